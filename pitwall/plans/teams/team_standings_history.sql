SELECT race_id, constructor_id, race_year, race_round, race_name, constructor_ref, constructor_name, nationality,
    standings_points,
    count(CASE WHEN standings_position IN (1, 2, 3) THEN 1 END) OVER (
        PARTITION BY constructor_id ORDER BY race_year, race_round, race_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top_three_before,
    lag(standings_position) OVER (
        PARTITION BY constructor_id, series_id, race_year ORDER BY race_round, race_id) AS rank_before_race
FROM constructor_standings JOIN races USING (race_id) LEFT JOIN constructors USING (constructor_id)
WHERE standings_points IS NOT NULL
