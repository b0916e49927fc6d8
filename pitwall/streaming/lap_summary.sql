SELECT race_id, driver_id, count(DISTINCT lap) AS lap_count,
    count(DISTINCT lap) FILTER (lap_position = 1) AS laps_led, min(lap_ms) AS best_lap_ms
FROM lap_times GROUP BY race_id, driver_id
