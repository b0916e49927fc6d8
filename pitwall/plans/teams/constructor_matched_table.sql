SELECT result_id, qualify_id, race_id, constructor_id, race_points, standings_points, standings_position,
    season_wins, quali_position, q1, q2, q3, grid, position_order, points, laps, finish_time, finish_ms,
    fastest_lap, fastest_lap_rank, fastest_lap_time, fastest_lap_speed, constructor_ref, constructor_name,
    nationality, race_year, race_round, circuit_id, race_name
FROM results
JOIN qualifying USING (race_id, constructor_id)
JOIN constructor_standings USING (race_id, constructor_id)
JOIN constructors USING (constructor_id)
JOIN races USING (race_id)
WHERE race_points IS NOT NULL AND standings_points IS NOT NULL
