SELECT race_id, driver_id, race_year, race_round, race_name, driver_ref, forename, surname, standings_points,
    count(CASE WHEN standings_position IN (1, 2, 3) THEN 1 END) OVER (
        PARTITION BY driver_id ORDER BY race_year, race_round, race_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top_three_before,
    lag(standings_position) OVER (
        PARTITION BY driver_id, series_id, race_year ORDER BY race_round, race_id) AS rank_before_race
FROM driver_standings JOIN races USING (race_id) LEFT JOIN drivers USING (driver_id)
