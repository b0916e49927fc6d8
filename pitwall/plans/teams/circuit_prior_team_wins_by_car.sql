-- uses: dated_results
WITH cars AS (
    SELECT DISTINCT race_id, driver_id, constructor_id, circuit_id, race_date,
        bool_or(position_order = 1) OVER (PARTITION BY race_id, constructor_id) AS team_won
    FROM dated_results
)
SELECT race_id, driver_id, constructor_id, circuit_id,
    count(CASE WHEN team_won THEN 1 END) OVER (
        PARTITION BY constructor_id, circuit_id ORDER BY race_date NULLS LAST, race_id, driver_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cars_in_winning_races
FROM cars
