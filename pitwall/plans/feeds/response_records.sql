-- uses: counting_responses
-- Each record's fields as maps by the type they can be read as.
WITH items AS (
    SELECT response_id, endpoint, params, (generate_subscripts(records, 1) - 1)::INT AS record_index,
        unnest(records) AS record
    FROM counting_responses
), described AS (
    SELECT *, [{'name': name, 'kind': json_type(record, name), 'text': json_extract_string(record, name)}
        FOR name IN list_distinct(json_keys(record))] AS fields
    FROM items
)
SELECT * EXCLUDE (fields),
    map_from_entries([(f.name, f.text) FOR f IN fields IF f.kind = 'VARCHAR']) AS texts,
    map_from_entries([(f.name, try_cast(f.text AS BIGINT)) FOR f IN fields IF f.kind LIKE '%BIGINT']) AS integers,
    map_from_entries([(f.name, try_cast(f.text AS DOUBLE))
        FOR f IN fields IF f.kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')]) AS numbers,
    map_from_entries([(f.name, try_cast(regexp_replace(f.text, '(T\d\d:\d\d)([Z+-])', '\1:00\2') AS TIMESTAMPTZ))
        FOR f IN fields
        IF regexp_full_match(f.text, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)')]) AS instants
FROM described
