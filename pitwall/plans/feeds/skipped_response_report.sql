WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS document,
        json_extract(document, '$[*]') AS records
    FROM api_responses
)
SELECT response_id, endpoint, params, http_status,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
        WHEN json_type(document) IS DISTINCT FROM 'ARRAY'
            OR len([1 FOR item IN records IF json_type(item) = 'OBJECT']) < len(records) THEN 'malformed'
        WHEN len(records) = 0 THEN 'empty' END AS reason
FROM parsed WHERE reason IS NOT NULL
