SELECT race_id, lead(race_id) OVER (PARTITION BY series_id, race_year ORDER BY race_round, race_id) AS next_race_id
FROM races
QUALIFY next_race_id IS NOT NULL
