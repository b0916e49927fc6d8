-- uses: constructor_race_table
WITH parsed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(finish_position, '[0-9]{1,9}') THEN try_cast(finish_position AS INT) ELSE 40 END
            AS finish_position,
        CASE WHEN regexp_full_match(fastest_lap, '[0-9]{1,9}') THEN try_cast(fastest_lap AS INT) ELSE 0 END
            AS fastest_lap,
        CASE WHEN regexp_full_match(fastest_lap_speed, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN try_cast(fastest_lap_speed AS DOUBLE) END
            AS fastest_lap_speed)
    FROM constructor_race_table
), filled AS (
    SELECT * REPLACE (
        coalesce(constructor_id, -1) AS constructor_id,
        coalesce(result_id, -1) AS result_id,
        coalesce(nationality, 'Unknown') AS nationality,
        coalesce(standings_points, 0) AS standings_points,
        coalesce(season_wins, 0) AS season_wins,
        coalesce(sprint_points, 0) AS sprint_points,
        coalesce(race_points, median(race_points) OVER ()) AS race_points,
        coalesce(points, median(points) OVER ()) AS points,
        coalesce(fastest_lap_seconds, median(fastest_lap_seconds) OVER ()) AS fastest_lap_seconds,
        coalesce(fastest_lap_speed, median(fastest_lap_speed) OVER ()) AS fastest_lap_speed,
        coalesce(q1, median(q1) OVER ()) AS q1,
        coalesce(q2, median(q2) OVER ()) AS q2,
        coalesce(q3, median(q3) OVER ()) AS q3,
        try_cast(trunc(coalesce(grid, median(grid) OVER ())) AS INT) AS grid,
        try_cast(trunc(coalesce(position_order, median(position_order) OVER ())) AS INT) AS position_order,
        try_cast(trunc(coalesce(standings_position, median(standings_position) OVER ())) AS INT) AS standings_position,
        try_cast(trunc(coalesce(quali_position, median(quali_position) OVER ())) AS INT) AS quali_position,
        try_cast(trunc(coalesce(sprint_grid, median(sprint_grid) OVER ())) AS INT) AS sprint_grid,
        try_cast(trunc(coalesce(sprint_position, median(sprint_position) OVER ())) AS INT) AS sprint_position)
    FROM parsed
)
SELECT * REPLACE (
    if(fastest_lap_seconds > 200, 200, fastest_lap_seconds) AS fastest_lap_seconds,
    if(fastest_lap_speed > 400, 400, fastest_lap_speed) AS fastest_lap_speed,
    if(standings_points > 500, 500, standings_points) AS standings_points,
    if(standings_position > 21, 21, standings_position) AS standings_position,
    if(season_wins > 25, 25, season_wins) AS season_wins)
FROM filled
