-- uses: counting_responses
WITH requests AS (
    SELECT endpoint, params, count(*) AS response_count, bool_or(http_status = 422) AS refused
    FROM api_responses GROUP BY ALL
)
SELECT endpoint, params,
    CASE WHEN len(records) > 0 THEN 'saved' WHEN len(records) = 0 THEN 'empty'
        WHEN refused THEN 'invalid' ELSE 'failed' END AS outcome,
    response_count, response_id, coalesce(len(records), 0) AS row_count,
    CASE WHEN len(records) > 0
        THEN array_to_string(list_sort(list_distinct(flatten([json_keys(item) FOR item IN records]))), ',')
    END AS field_names
FROM requests LEFT JOIN counting_responses USING (endpoint, params)
