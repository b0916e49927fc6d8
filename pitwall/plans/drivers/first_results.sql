-- uses: dated_results
SELECT * FROM dated_results
QUALIFY result_id = min(result_id) OVER (PARTITION BY race_id, driver_id)
