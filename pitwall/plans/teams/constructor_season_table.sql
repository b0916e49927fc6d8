-- uses: constructor_clean_table
SELECT series_id, race_year, constructor_id, nationality,
    sum(race_points) AS race_points, avg(grid) AS grid, avg(finish_position) AS finish_position,
    avg(position_order) AS position_order, sum(points) AS points, sum(fastest_lap)::BIGINT AS fastest_lap,
    avg(fastest_lap_seconds) AS fastest_lap_seconds, avg(fastest_lap_speed) AS fastest_lap_speed,
    max(standings_points) AS standings_points, min(standings_position) AS standings_position,
    max(season_wins) AS season_wins, avg(quali_position) AS quali_position,
    avg(q1) AS q1, avg(q2) AS q2, avg(q3) AS q3, avg(sprint_grid) AS sprint_grid,
    avg(sprint_position) AS sprint_position, sum(sprint_points) AS sprint_points,
    CASE WHEN min(standings_position) <= 3 THEN 1 ELSE 0 END AS target
FROM constructor_clean_table
GROUP BY series_id, race_year, constructor_id, nationality
