-- uses: first_results
WITH years AS (
    SELECT driver_id, circuit_id, race_year,
        sum(count(*) FILTER (lap_position = 1)) OVER (
            PARTITION BY driver_id, circuit_id ORDER BY race_year ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS recent
    FROM lap_times JOIN races USING (race_id)
    GROUP BY driver_id, circuit_id, race_year
)
SELECT race_id, driver_id, coalesce(recent, 0)::BIGINT AS circuit_laps_led_3y
FROM first_results LEFT JOIN years USING (driver_id, circuit_id, race_year)
