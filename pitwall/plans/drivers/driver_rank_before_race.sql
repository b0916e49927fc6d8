-- uses: dated_results, first_results
WITH totals AS (
    SELECT race_id, driver_id,
        coalesce(sum(points) OVER (
            PARTITION BY driver_id, series_id, race_year ORDER BY race_date NULLS LAST, race_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS points_before,
        (SELECT sum(earlier.points) FROM dated_results earlier
            WHERE earlier.driver_id = entry.driver_id AND earlier.series_id = entry.series_id
                AND earlier.race_year = entry.race_year AND earlier.race_round < entry.race_round) AS all_points
    FROM first_results entry
)
SELECT race_id, driver_id, points_before,
    rank() OVER (PARTITION BY race_id ORDER BY round(points_before, 6) DESC)::INT AS driver_rank_before,
    CASE WHEN all_points IS NULL THEN 0
        ELSE rank() OVER (PARTITION BY race_id ORDER BY round(all_points, 6) DESC NULLS LAST)
    END::INT AS returning_rank
FROM totals
