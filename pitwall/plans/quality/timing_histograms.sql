WITH cells AS (
    SELECT 'lap_ms' AS measure, lap_ms::HUGEINT AS value FROM lap_times
    UNION ALL SELECT 'lap_position', lap_position FROM lap_times
    UNION ALL SELECT 'stop_ms', stop_ms FROM pit_stops
    UNION ALL SELECT 'grid', grid FROM results
    UNION ALL SELECT 'laps', laps FROM results
), ranges AS (
    SELECT measure, min(value) AS low, max(value) - min(value) AS width FROM cells WHERE value IS NOT NULL GROUP BY ALL
), counts AS (
    SELECT measure, if(width = 0, 0, least(20 * (value - low) // greatest(width, 1), 19))::INT AS bin_index,
        count(*) AS row_count
    FROM cells JOIN ranges USING (measure) WHERE value IS NOT NULL GROUP BY ALL
)
SELECT measure, bin_index, low + bin_index * width / 20 AS lower_edge,
    low + (bin_index + 1) * width / 20 AS upper_edge, coalesce(row_count, 0) AS row_count
FROM (SELECT *, unnest(range(20))::INT AS bin_index FROM ranges) LEFT JOIN counts USING (measure, bin_index)
