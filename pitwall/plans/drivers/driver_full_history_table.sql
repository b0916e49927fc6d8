-- uses: dated_results, race_laps_led, driver_season_dnf_rate
WITH leads AS (
    SELECT race_id, driver_id,
        sum(laps_led) OVER (PARTITION BY driver_id ORDER BY race_id ROWS 2 PRECEDING)::BIGINT AS laps_led_last3
    FROM race_laps_led JOIN races USING (race_id)
), best_laps AS (
    SELECT driver_id, circuit_id, min(lap_ms) AS best_lap_ms FROM lap_times JOIN races USING (race_id) GROUP BY ALL
)
SELECT result_id, race_id, circuit_id, race_year, driver_id, constructor_id, grid, position_order,
    laps_led_last3, best_lap_ms,
    sum(CASE WHEN position_order = 1 THEN 1 END) OVER (PARTITION BY driver_id, circuit_id)::BIGINT
        AS driver_wins_at_circuit,
    sum(CASE WHEN position_order = 1 THEN 1 END) OVER (PARTITION BY constructor_id, circuit_id)::BIGINT
        AS team_wins_at_circuit,
    dnf_rate AS season_dnf_rate
FROM dated_results
LEFT JOIN leads USING (race_id, driver_id)
LEFT JOIN best_laps USING (driver_id, circuit_id)
LEFT JOIN driver_season_dnf_rate USING (series_id, race_year, driver_id)
