WITH parsed AS (
    SELECT response_id, endpoint, params, CASE WHEN json_valid(body) THEN body END::JSON AS document
    FROM api_responses WHERE http_status = 200
), usable AS (
    SELECT *, json_extract(document, '$[*]') AS records FROM parsed
    WHERE json_type(document) = 'ARRAY' AND len([1 FOR item IN records IF json_type(item) = 'OBJECT']) = len(records)
)
SELECT response_id, endpoint, params, records FROM usable
QUALIFY response_id = max(response_id) OVER (PARTITION BY endpoint, params)
