-- uses: dated_results, first_results
WITH visits AS (SELECT DISTINCT driver_id, circuit_id, race_year FROM dated_results),
starts AS (
    SELECT driver_id, circuit_id, visits.race_year, count(*) FILTER (finish_position = '1') AS wins, count(*) AS starts
    FROM visits JOIN dated_results earlier USING (driver_id, circuit_id)
    WHERE earlier.race_year < visits.race_year GROUP BY ALL
), driven AS (
    SELECT driver_id, circuit_id, visits.race_year, count(*) AS lap_count, count(*) FILTER (lap_position = 1) AS led
    FROM visits JOIN (SELECT * FROM lap_times JOIN races USING (race_id)) earlier USING (driver_id, circuit_id)
    WHERE earlier.race_year < visits.race_year GROUP BY ALL
), history AS (SELECT * FROM starts LEFT JOIN driven USING (driver_id, circuit_id, race_year))
SELECT race_id, driver_id, coalesce(wins, 0) AS circuit_wins_before, coalesce(starts, 0) AS circuit_starts_before,
    coalesce(lap_count, 0) AS circuit_laps_before, coalesce(led, 0) AS circuit_laps_led_before
FROM first_results LEFT JOIN history USING (driver_id, circuit_id, race_year)
