-- uses: first_results
SELECT race_id, driver_id,
    avg(nullif(grid, 0)::BIGINT - position_order) OVER (
        PARTITION BY driver_id ORDER BY race_date NULLS LAST, race_id
        ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS prior_places_gained
FROM first_results
