WITH dated_laps AS (SELECT driver_id, circuit_id, race_year, lap_position FROM lap_times JOIN races USING (race_id)),
totals AS (
    SELECT driver_id, circuit_id, count(*) AS laps_led FROM dated_laps
    WHERE lap_position = 1 AND race_year IN (SELECT DISTINCT race_year FROM dated_laps ORDER BY 1 DESC LIMIT 3)
    GROUP BY ALL
), circuits AS (SELECT * FROM races QUALIFY race_id = max(race_id) OVER (PARTITION BY circuit_id))
SELECT driver_id, circuit_id, forename, surname, driver_ref, circuit_name, circuit_country, laps_led
FROM totals JOIN circuits USING (circuit_id) LEFT JOIN drivers USING (driver_id)
