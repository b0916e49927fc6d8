-- uses: first_results
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY race_year DESC, race_round DESC, race_id DESC) AS place
    FROM first_results QUALIFY place <= 5
)
SELECT driver_id, count(*)::INT AS recent_races, arg_min(race_id, place) AS last_race_id, sum(points) AS recent_points,
    avg(grid) FILTER (grid > 0) AS recent_grid_mean,
    avg(CASE WHEN status_text ILIKE '%finished%' THEN 0 ELSE 1 END) AS recent_dnf_rate
FROM latest GROUP BY driver_id
