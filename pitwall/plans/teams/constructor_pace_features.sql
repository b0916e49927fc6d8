-- uses: constructor_clean_table
WITH scored AS (
    SELECT *, list_avg([time FOR time IN [q1, q2, q3] IF time > 0]) AS qualifying_score FROM constructor_clean_table
)
SELECT race_id, constructor_id, result_id, qualifying_score,
    avg(qualifying_score) OVER (
        PARTITION BY constructor_id ORDER BY race_year, race_round, race_id, result_id ROWS 4 PRECEDING)
        AS qualifying_form,
    grid::DOUBLE - position_order AS grid_vs_finish,
    sprint_grid::DOUBLE - sprint_position AS sprint_gain,
    fastest_lap_seconds - median(fastest_lap_seconds) OVER (PARTITION BY race_id) AS fastlap_norm,
    fastest_lap_speed - median(fastest_lap_speed) OVER (PARTITION BY race_id) AS fastlap_speed_norm
FROM scored
