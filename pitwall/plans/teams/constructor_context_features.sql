-- uses: constructor_clean_table
SELECT race_id, constructor_id, result_id,
    race_round / nullif(max(race_round) OVER season, 0) AS race_progress,
    max(standings_points) OVER season - standings_points AS championship_gap,
    CASE WHEN standings_position <= 3 THEN 1 ELSE 0 END AS is_title_contender,
    lag(race_points) OVER track AS last_track_points,
    avg(race_points) OVER track AS track_average_points
FROM constructor_clean_table
WINDOW season AS (PARTITION BY series_id, race_year),
    track AS (PARTITION BY constructor_id, circuit_id ORDER BY race_year, race_round, race_id, result_id)
