-- uses: constructor_race_table
WITH described AS (
    SELECT {'data_type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM constructor_race_table
), cells AS (
    SELECT column_name, cell.text,
        CASE cell.data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(cell.data_type) END
            AS data_type
    FROM (UNPIVOT described ON COLUMNS(*) INTO NAME column_name VALUE cell)
), counts AS (
    SELECT column_name, data_type, count(*) AS copies,
        CASE WHEN data_type <> 'string' THEN round(try_cast(text AS DOUBLE), 6) END AS number,
        CASE WHEN data_type <> 'double' THEN text END AS listed,
        text IS NULL AS is_null
    FROM cells GROUP BY ALL
)
SELECT column_name, data_type, sum(copies)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (is_null), 0)::BIGINT AS null_count,
    count(*) FILTER (NOT is_null) AS distinct_count, distinct_count = 1 AS is_constant,
    CASE WHEN distinct_count < 20 THEN string_agg(listed, '|' ORDER BY number, listed) END AS value_list
FROM counts GROUP BY column_name, data_type
