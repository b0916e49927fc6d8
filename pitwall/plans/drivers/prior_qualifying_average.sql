SELECT race_id, driver_id,
    avg(min(quali_position)) OVER (
        PARTITION BY driver_id ORDER BY race_date NULLS LAST, race_id
        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS prior_quali_mean
FROM qualifying JOIN races USING (race_id)
GROUP BY race_id, driver_id, race_date
