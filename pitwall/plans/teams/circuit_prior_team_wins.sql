-- uses: dated_results
SELECT race_id, constructor_id, circuit_id,
    count(CASE WHEN bool_or(position_order = 1) THEN 1 END) OVER (
        PARTITION BY constructor_id, circuit_id ORDER BY race_date NULLS LAST, race_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS team_circuit_wins
FROM dated_results
GROUP BY race_id, constructor_id, circuit_id, race_date
