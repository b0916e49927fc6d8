WITH texts AS (
    SELECT unnest([q1, q2, q3]) AS text FROM qualifying
    UNION SELECT unnest([fastest_lap_time, finish_position]) FROM results
    UNION SELECT finish_position FROM sprint_results
), parsed AS (
    SELECT text,
        CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN try_cast(text AS DOUBLE) END AS number,
        CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *: *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(split_part(text, ':', 1) AS DOUBLE) * 60 + try_cast(split_part(text, ':', 2) AS DOUBLE)
        END AS seconds
    FROM texts
), quali AS (
    SELECT race_id, constructor_id, avg(quali_position) AS quali_position,
        avg(one.seconds) AS q1, avg(two.seconds) AS q2, avg(three.seconds) AS q3
    FROM qualifying
    LEFT JOIN parsed one ON one.text = q1 LEFT JOIN parsed two ON two.text = q2 LEFT JOIN parsed three ON three.text = q3
    GROUP BY ALL
), sprints AS (
    SELECT race_id, constructor_id, avg(grid) AS sprint_grid, avg(number) AS sprint_position,
        avg(points) AS sprint_points
    FROM sprint_results LEFT JOIN parsed ON text = finish_position
    GROUP BY ALL
)
SELECT race_id, constructor_id, result_id, series_id, race_year, race_round, circuit_id,
    month(race_date)::INT AS race_month, (isodow(race_date) - 1)::INT AS race_weekday,
    race_points, grid, finish_position, position_order, points, fastest_lap, lap.seconds AS fastest_lap_seconds,
    fastest_lap_speed, standings_points, standings_position, season_wins, nationality, quali_position, q1, q2, q3,
    sprint_grid, sprint_position, sprint_points, CASE WHEN finish.number = 1 THEN 1 ELSE 0 END AS target
FROM races
LEFT JOIN (SELECT * FROM constructor_standings WHERE race_points IS NOT NULL) USING (race_id)
LEFT JOIN results USING (race_id, constructor_id)
LEFT JOIN constructors USING (constructor_id)
LEFT JOIN quali USING (race_id, constructor_id)
LEFT JOIN sprints USING (race_id, constructor_id)
LEFT JOIN parsed lap ON lap.text = fastest_lap_time
LEFT JOIN parsed finish ON finish.text = finish_position
