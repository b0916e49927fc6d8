WITH kept AS (SELECT * FROM results QUALIFY result_id = min(result_id) OVER (PARTITION BY race_id, driver_id))
SELECT race_id, driver_id, max(laps) OVER race AS race_laps, laps / nullif(max(laps) OVER race, 0) AS completion_ratio
FROM kept
WINDOW race AS (PARTITION BY race_id)
