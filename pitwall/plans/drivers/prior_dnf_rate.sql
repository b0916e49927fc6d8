-- uses: dated_results
WITH flagged AS (
    SELECT *, CASE WHEN status_text ILIKE '%finished%' THEN 0 ELSE 1 END AS is_dnf FROM dated_results
)
SELECT race_id, driver_id,
    coalesce(avg(is_dnf) OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior_dnf_rate,
    avg(is_dnf) OVER (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS last5_dnf_rate
FROM flagged
WINDOW career AS (PARTITION BY driver_id ORDER BY race_date NULLS LAST, race_id, result_id)
QUALIFY result_id = min(result_id) OVER (PARTITION BY race_id, driver_id)
