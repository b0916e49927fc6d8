-- uses: next_races
SELECT next_race_id AS race_id, driver_id, standings_points AS standings_points_before,
    standings_position AS standings_position_before, season_wins AS season_wins_before
FROM driver_standings JOIN next_races USING (race_id)
