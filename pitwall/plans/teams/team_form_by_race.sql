SELECT race_id, constructor_id,
    avg(race_points) OVER (team ROWS 2 PRECEDING) AS rolling_points_3,
    avg(race_points) OVER (team ROWS 4 PRECEDING) AS rolling_points_5,
    rolling_points_3 - lag(race_points) OVER team AS momentum,
    sum(race_points) OVER (PARTITION BY constructor_id, series_id, race_year ORDER BY race_round, race_id)
        AS season_points_so_far,
    lag(race_points) OVER track AS last_track_points,
    avg(race_points) OVER track AS track_average_points,
    avg(race_points) OVER (team ROWS BETWEEN 39 PRECEDING AND 20 PRECEDING) AS previous_season_avg
FROM constructor_standings JOIN races USING (race_id)
WHERE race_points IS NOT NULL
WINDOW team AS (PARTITION BY constructor_id ORDER BY race_year, race_round, race_id),
    track AS (PARTITION BY constructor_id, circuit_id ORDER BY race_year, race_round, race_id)
