-- uses: dated_results
WITH totals AS (
    SELECT race_id, constructor_id,
        (SELECT sum(earlier.points) FROM dated_results earlier
            WHERE earlier.constructor_id = entry.constructor_id AND earlier.series_id = entry.series_id
                AND earlier.race_year = entry.race_year AND earlier.race_round < entry.race_round) AS total
    FROM (SELECT DISTINCT race_id, constructor_id, series_id, race_year, race_round FROM dated_results) entry
)
SELECT race_id, constructor_id, coalesce(total, 0) AS points_before,
    rank() OVER (PARTITION BY race_id ORDER BY round(coalesce(total, 0), 6) DESC)::INT AS team_rank_before,
    CASE WHEN total IS NULL THEN 0
        ELSE rank() OVER (PARTITION BY race_id ORDER BY round(total, 6) DESC NULLS LAST)
    END::INT AS returning_rank
FROM totals
