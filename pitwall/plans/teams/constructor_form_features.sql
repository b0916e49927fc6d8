-- uses: constructor_clean_table
WITH flagged AS (
    SELECT *, CASE WHEN grid > 0 AND (position_order = 0 OR race_points = 0) THEN 1 ELSE 0 END AS is_dnf
    FROM constructor_clean_table
)
SELECT race_id, constructor_id, result_id,
    avg(race_points) OVER (team ROWS 2 PRECEDING) AS rolling_points_3,
    avg(race_points) OVER (team ROWS 4 PRECEDING) AS rolling_points_5,
    lag(race_points) OVER team AS prev_points,
    rolling_points_3 - prev_points AS momentum,
    (season_wins - lag(season_wins) OVER team)::DOUBLE AS win_momentum,
    sum(race_points) OVER (
        PARTITION BY constructor_id, series_id, race_year ORDER BY race_round, race_id, result_id)
        AS season_points_so_far,
    is_dnf,
    avg(is_dnf) OVER (team ROWS 4 PRECEDING) AS rolling_dnf_rate,
    avg(race_points) OVER (team ROWS BETWEEN 39 PRECEDING AND 20 PRECEDING) AS previous_season_avg
FROM flagged
WINDOW team AS (PARTITION BY constructor_id ORDER BY race_year, race_round, race_id, result_id)
