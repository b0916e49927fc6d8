-- The other tables have no text columns.
WITH cells AS (
    SELECT 'races' AS table_name, * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM races) ON COLUMNS(*))
    UNION ALL SELECT 'results', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM results) ON COLUMNS(*))
    UNION ALL SELECT 'lap_times', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM lap_times) ON COLUMNS(*))
    UNION ALL SELECT 'qualifying', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM qualifying) ON COLUMNS(*))
    UNION ALL SELECT 'pit_stops', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM pit_stops) ON COLUMNS(*))
    UNION ALL SELECT 'sprint_results', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM sprint_results) ON COLUMNS(*))
    UNION ALL SELECT 'drivers', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM drivers) ON COLUMNS(*))
    UNION ALL SELECT 'constructors', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM constructors) ON COLUMNS(*))
), fields AS (
    SELECT table_name, name AS column_name, value AS value_text,
        regexp_full_match(value, ' *[+-]?\d+ *') AND try_cast(value AS BIGINT) IS NOT NULL AS is_whole,
        regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND coalesce(isfinite(try_cast(value AS DOUBLE)), false) AS is_number
    FROM cells WHERE value NOT IN ('', '\N', 'NaN', 'n/a')
), shares AS (
    SELECT table_name, column_name, avg(is_number::INT) AS numeric_share,
        if(bool_or(is_number AND NOT is_whole), 'double', 'bigint') AS type_without
    FROM fields GROUP BY table_name, column_name
)
SELECT table_name, column_name, value_text, count(*) AS row_count, numeric_share, type_without
FROM fields JOIN shares USING (table_name, column_name)
WHERE NOT is_number AND numeric_share >= 0.5
GROUP BY ALL
