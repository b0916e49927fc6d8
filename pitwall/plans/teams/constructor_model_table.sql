-- uses: constructor_clean_table, constructor_form_features, constructor_pace_features, constructor_context_features
WITH features AS (
    SELECT * FROM constructor_form_features
    JOIN constructor_pace_features USING (race_id, constructor_id, result_id)
    JOIN constructor_context_features USING (race_id, constructor_id, result_id)
), filled AS (
    SELECT race_id, constructor_id, result_id, prev_points, is_dnf, is_title_contender,
        coalesce(
            COLUMNS(* EXCLUDE (race_id, constructor_id, result_id, prev_points, is_dnf, is_title_contender)),
            median(COLUMNS(* EXCLUDE (race_id, constructor_id, result_id, prev_points, is_dnf, is_title_contender)))
                OVER ())
    FROM features
)
SELECT race_id, constructor_id, result_id, race_year, race_round, race_month, race_weekday, race_points, grid,
    finish_position, position_order, points, fastest_lap, fastest_lap_seconds, fastest_lap_speed, nationality,
    quali_position, q1, q2, q3, sprint_grid, sprint_position, sprint_points, rolling_points_3, rolling_points_5,
    prev_points, momentum, qualifying_score, qualifying_form, grid_vs_finish, season_points_so_far, race_progress,
    last_track_points, track_average_points, is_dnf, rolling_dnf_rate, is_title_contender, championship_gap,
    fastlap_norm, fastlap_speed_norm, sprint_gain, previous_season_avg, win_momentum, target
FROM constructor_clean_table JOIN filled USING (race_id, constructor_id, result_id)
