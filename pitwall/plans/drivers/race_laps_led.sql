SELECT race_id, driver_id, count(*) AS laps_led FROM lap_times WHERE lap_position = 1 GROUP BY ALL
