-- uses: first_results
WITH standings AS (
    SELECT 'driver' AS kind, race_id, driver_id AS competitor, standings_position FROM driver_standings
    UNION ALL
    SELECT 'team', race_id, constructor_id, standings_position FROM constructor_standings
    WHERE standings_points IS NOT NULL
), history AS (
    SELECT kind, race_id, competitor,
        count(CASE WHEN standings_position IN (1, 2, 3) THEN 1 END) OVER (
            PARTITION BY kind, competitor ORDER BY race_date NULLS LAST, race_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top_three,
        lag(standings_position) OVER (
            PARTITION BY kind, competitor, series_id, race_year ORDER BY race_date NULLS LAST, race_id) AS previous
    FROM standings JOIN races USING (race_id)
)
SELECT entry.race_id, driver_id, constructor_id,
    coalesce(own.top_three, 0) AS driver_top_three_standings, coalesce(team.top_three, 0) AS team_top_three_standings,
    coalesce(own.previous, 0) AS driver_previous_standing, coalesce(team.previous, 0) AS team_previous_standing
FROM first_results entry
LEFT JOIN history own ON own.kind = 'driver' AND own.race_id = entry.race_id AND own.competitor = driver_id
LEFT JOIN history team ON team.kind = 'team' AND team.race_id = entry.race_id AND team.competitor = constructor_id
