SELECT race_id, driver_id, lap, (sum(lap_ms) OVER last5)::BIGINT AS last5_sum_ms,
    avg(lap_ms) OVER last5 AS last5_mean_ms, min(lap_ms) OVER last5 AS last5_min_ms
FROM (SELECT DISTINCT race_id, driver_id, lap, lap_ms FROM lap_times)
WINDOW last5 AS (PARTITION BY race_id, driver_id ORDER BY lap ROWS 4 PRECEDING)
