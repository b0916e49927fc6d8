-- uses: dated_results
WITH totals AS (
    SELECT driver_id, circuit_id, count(*) AS start_count, 100 * sum(grid) / count(grid) AS hundredths
    FROM dated_results GROUP BY ALL
)
SELECT driver_id, circuit_id, start_count, round_even(hundredths, 0) / 100 AS grid_mean FROM totals
