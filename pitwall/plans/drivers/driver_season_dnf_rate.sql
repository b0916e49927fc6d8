-- uses: dated_results
SELECT series_id, race_year, driver_id, count(*) AS result_count,
    count(*) FILTER (status_text NOT LIKE '%Finished%') AS dnf_count, dnf_count / result_count AS dnf_rate
FROM dated_results WHERE status_text IS NOT NULL
GROUP BY series_id, race_year, driver_id
