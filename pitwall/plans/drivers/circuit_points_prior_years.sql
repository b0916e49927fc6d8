-- uses: dated_results, first_results
WITH years AS (
    SELECT driver_id, circuit_id, race_year,
        sum(sum(points)) OVER (
            PARTITION BY driver_id, circuit_id ORDER BY race_year ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS recent
    FROM dated_results
    GROUP BY driver_id, circuit_id, race_year
)
SELECT race_id, driver_id, coalesce(recent, 0) AS circuit_points_3y
FROM first_results JOIN years USING (driver_id, circuit_id, race_year)
