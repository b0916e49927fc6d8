-- uses: named_entries, prior_grid_average, prior_laps_led, prior_points, circuit_prior_best_lap
-- uses: circuit_prior_driver_record, circuit_prior_team_wins, prior_qualifying_average, prior_dnf_rate
-- uses: race_completion_ratio, prior_pit_stop_average, prior_places_gained, team_rank_before_race
-- uses: driver_rank_before_race, official_standings_features, circuit_laps_led_prior_years
-- uses: circuit_points_prior_years, circuit_team_wins_prior_years
SELECT entry.* EXCLUDE (race_date, final_position),
    prior_grid_mean, led.prior_laps_led, scored.prior_points, circuit_best_lap_ms, circuit_wins, team_circuit_wins,
    prior_quali_mean, retired.prior_dnf_rate, circuit_starts, completion_ratio, prior_pit_stop_mean,
    gained.prior_places_gained, team_rank_before, driver_rank_before, driver_top_three_standings,
    team_top_three_standings, driver_previous_standing, team_previous_standing, circuit_laps_led_3y,
    circuit_points_3y, team_circuit_wins_3y, final_position
FROM named_entries entry
LEFT JOIN circuit_prior_team_wins USING (race_id, constructor_id)
LEFT JOIN team_rank_before_race USING (race_id, constructor_id)
LEFT JOIN circuit_team_wins_prior_years USING (race_id, constructor_id)
LEFT JOIN prior_grid_average USING (race_id, driver_id)
LEFT JOIN prior_laps_led led USING (race_id, driver_id)
LEFT JOIN prior_points scored USING (race_id, driver_id)
LEFT JOIN circuit_prior_best_lap USING (race_id, driver_id)
LEFT JOIN circuit_prior_driver_record USING (race_id, driver_id)
LEFT JOIN prior_qualifying_average USING (race_id, driver_id)
LEFT JOIN prior_dnf_rate retired USING (race_id, driver_id)
LEFT JOIN race_completion_ratio USING (race_id, driver_id)
LEFT JOIN prior_pit_stop_average USING (race_id, driver_id)
LEFT JOIN prior_places_gained gained USING (race_id, driver_id)
LEFT JOIN driver_rank_before_race USING (race_id, driver_id)
LEFT JOIN official_standings_features USING (race_id, driver_id)
LEFT JOIN circuit_laps_led_prior_years USING (race_id, driver_id)
LEFT JOIN circuit_points_prior_years USING (race_id, driver_id)
