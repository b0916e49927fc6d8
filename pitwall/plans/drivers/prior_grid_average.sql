-- uses: dated_results
WITH starts AS (
    SELECT race_id, driver_id, constructor_id, race_year, race_round, min(grid) AS grid
    FROM dated_results GROUP BY ALL
)
SELECT race_id, driver_id,
    round(avg(CASE WHEN grid > 0 THEN grid END) OVER (
        PARTITION BY driver_id ORDER BY race_year, race_round, race_id, constructor_id
        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 2) AS prior_grid_mean
FROM starts
QUALIFY constructor_id = min(constructor_id) OVER (PARTITION BY race_id, driver_id)
