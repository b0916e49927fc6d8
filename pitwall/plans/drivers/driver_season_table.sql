-- uses: dated_results, race_weather_lookup, circuit_history_before_year, season_form_carried, standings_carried
SELECT result_id, race_id, driver_id, constructor_id, circuit_id, race_year, grid, finish_position,
    temperature, precipitation, windspeed,
    circuit_wins_before, circuit_starts_before, circuit_laps_before, circuit_laps_led_before,
    season_podiums, recent_dnf_rate, recent_points, season_laps_led,
    standings_points_before, standings_position_before, season_wins_before
FROM dated_results
LEFT JOIN race_weather_lookup USING (race_id)
LEFT JOIN circuit_history_before_year USING (race_id, driver_id)
LEFT JOIN season_form_carried USING (race_id, driver_id)
LEFT JOIN standings_carried USING (race_id, driver_id)
