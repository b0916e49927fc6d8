SELECT driver_id, circuit_id, count(*) AS stop_count, count(DISTINCT race_id) AS race_count,
    stop_count / race_count AS stops_per_race
FROM pit_stops JOIN races USING (race_id)
GROUP BY driver_id, circuit_id
