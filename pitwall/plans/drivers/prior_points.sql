-- uses: dated_results
WITH by_row AS (
    SELECT race_id, driver_id,
        CASE WHEN row_number() OVER career > 6
            THEN sum(points) OVER (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) ELSE 0 END AS prior_points
    FROM dated_results
    WINDOW career AS (PARTITION BY driver_id ORDER BY race_date NULLS LAST, race_id, result_id)
    QUALIFY result_id = min(result_id) OVER (PARTITION BY race_id, driver_id)
), by_race AS (
    SELECT race_id, driver_id,
        coalesce(sum(sum(points)) OVER (
            PARTITION BY driver_id ORDER BY race_year, race_round, race_id
            ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 0) AS prior_points_plain
    FROM dated_results GROUP BY race_id, driver_id, race_year, race_round
)
SELECT * FROM by_row JOIN by_race USING (race_id, driver_id)
