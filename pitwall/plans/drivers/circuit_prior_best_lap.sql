SELECT race_id, driver_id, circuit_id,
    min(min(lap_ms)) OVER (
        PARTITION BY driver_id, circuit_id ORDER BY race_year, race_round, race_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS circuit_best_lap_ms
FROM lap_times JOIN races USING (race_id)
WHERE lap_ms IS NOT NULL
GROUP BY race_id, driver_id, circuit_id, race_year, race_round
