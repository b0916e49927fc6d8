-- uses: first_results, race_laps_led
SELECT race_id, driver_id,
    coalesce(sum(laps_led) OVER (
        PARTITION BY driver_id ORDER BY race_year, race_round, race_id
        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS prior_laps_led
FROM first_results LEFT JOIN race_laps_led USING (race_id, driver_id)
