-- uses: dated_results
SELECT race_id, driver_id, circuit_id,
    count(CASE WHEN min(position_order) = 1 THEN 1 END) OVER (
        PARTITION BY driver_id, circuit_id ORDER BY race_year, race_round, race_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS circuit_wins,
    row_number() OVER (PARTITION BY driver_id, circuit_id ORDER BY race_date NULLS LAST, race_id) - 1 AS circuit_starts
FROM dated_results
GROUP BY race_id, driver_id, circuit_id, race_year, race_round, race_date
