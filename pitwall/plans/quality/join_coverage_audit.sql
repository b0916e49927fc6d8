WITH offered AS (
    SELECT lookup_table, key, count(*) AS matches FROM (
        SELECT 'races' AS lookup_table, [race_id] AS key FROM races
        UNION ALL SELECT 'drivers', [driver_id] FROM drivers
        UNION ALL SELECT 'constructors', [constructor_id] FROM constructors
        UNION ALL SELECT 'constructor_standings', [race_id, constructor_id] FROM constructor_standings
        UNION ALL SELECT 'results', [race_id, driver_id] FROM results
        UNION ALL SELECT 'qualifying', [race_id, driver_id] FROM qualifying
        UNION ALL SELECT 'lap_times', [race_id, driver_id] FROM lap_times
        UNION ALL SELECT 'pit_stops', [race_id, driver_id] FROM pit_stops
        UNION ALL SELECT 'sprint_results', [race_id, driver_id] FROM sprint_results
        UNION ALL SELECT 'driver_standings', [race_id, driver_id] FROM driver_standings
    ) GROUP BY ALL
), asked AS (
    SELECT lookup_table, key, count(*) AS askers FROM (
        SELECT 'races' AS lookup_table, [race_id] AS key FROM results
        UNION ALL SELECT 'drivers', [driver_id] FROM results
        UNION ALL SELECT 'constructors', [constructor_id] FROM results
        UNION ALL SELECT 'constructor_standings', [race_id, constructor_id] FROM results
        UNION ALL SELECT unnest(['results', 'qualifying', 'lap_times', 'pit_stops', 'sprint_results', 'driver_standings']),
            [race_id, driver_id] FROM results
    ) GROUP BY ALL
)
SELECT lookup_table, count(matches) AS key_count, count(*) FILTER (matches > 1) AS repeated_keys,
    count(*) FILTER (askers IS NULL) AS unused_keys,
    coalesce(sum(askers) FILTER (matches IS NULL), 0)::BIGINT AS unmatched_results,
    coalesce(sum(askers * coalesce(matches, 1)), 0)::BIGINT AS joined_rows
FROM offered FULL JOIN asked USING (lookup_table, key)
GROUP BY lookup_table
