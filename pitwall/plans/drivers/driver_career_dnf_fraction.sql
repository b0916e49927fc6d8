SELECT driver_id, count(DISTINCT race_id) AS race_count,
    count(DISTINCT race_id) FILTER (status_text NOT LIKE '%Finished%') AS dnf_race_count,
    dnf_race_count / race_count AS dnf_fraction
FROM results GROUP BY driver_id
