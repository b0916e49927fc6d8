-- uses: first_results
WITH stops AS (SELECT race_id, driver_id, count(*) AS stop_count FROM pit_stops GROUP BY ALL)
SELECT race_id, driver_id,
    avg(coalesce(stop_count, 0)) OVER (
        PARTITION BY driver_id ORDER BY race_year, race_round, race_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_pit_stop_mean
FROM first_results LEFT JOIN stops USING (race_id, driver_id)
