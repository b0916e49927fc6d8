-- uses: dated_results, race_laps_led, next_races
WITH outcomes AS (
    SELECT *,
        CASE WHEN result_id = min(result_id) OVER (PARTITION BY race_id, driver_id) THEN laps_led END AS led_once,
        CASE WHEN regexp_full_match(finish_position, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN 0 ELSE 1 END AS is_dnf
    FROM dated_results LEFT JOIN race_laps_led USING (race_id, driver_id)
), states AS (
    SELECT race_id, driver_id,
        count(CASE WHEN finish_position IN ('1', '2', '3') THEN 1 END) OVER season AS season_podiums,
        avg(is_dnf) OVER (season ROWS 4 PRECEDING) AS recent_dnf_rate,
        sum(points) OVER (season ROWS 4 PRECEDING) AS recent_points,
        coalesce(sum(led_once) OVER season, 0)::BIGINT AS season_laps_led
    FROM outcomes
    WINDOW season AS (PARTITION BY driver_id, series_id, race_year ORDER BY race_round, result_id)
    QUALIFY result_id = max(result_id) OVER (PARTITION BY race_id, driver_id)
)
SELECT next_race_id AS race_id, driver_id, season_podiums, recent_dnf_rate, recent_points, season_laps_led
FROM states JOIN next_races USING (race_id)
