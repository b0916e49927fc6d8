SELECT results.*, series_id, race_year, race_round, race_date, circuit_id
FROM results JOIN races USING (race_id)
