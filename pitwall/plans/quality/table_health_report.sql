-- uses: constructor_clean_table
WITH lines AS (
    SELECT 'lap_times' AS table_name, [*COLUMNS(*)] AS cells FROM (SELECT COLUMNS(*)::VARCHAR FROM lap_times)
    UNION ALL SELECT 'pit_stops', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM pit_stops)
    UNION ALL SELECT 'race_weather', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM race_weather)
    UNION ALL SELECT 'constructor_clean_table', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(* EXCLUDE (result_id))::VARCHAR FROM constructor_clean_table)
), by_row AS (
    SELECT table_name, count(*) AS row_count, max(len(cells))::INT AS column_count,
        count(*) FILTER (list_count(cells) < len(cells)) AS rows_with_null,
        count(*) - count(DISTINCT cells) AS duplicate_rows
    FROM lines GROUP BY table_name
), by_column AS (
    SELECT table_name, place, count(*) FILTER (cell IN ('inf', '-inf')) AS infinite, count(DISTINCT cell) AS levels
    FROM (SELECT table_name, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM lines)
    GROUP BY table_name, place
)
SELECT by_row.*, sum(infinite)::BIGINT AS infinite_values, (count(*) FILTER (levels = 1))::INT AS constant_columns
FROM by_row JOIN by_column USING (table_name)
GROUP BY ALL
