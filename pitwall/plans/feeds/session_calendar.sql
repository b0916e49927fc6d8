-- uses: response_records
WITH sessions AS (
    SELECT integers['session_key'] AS session_key, integers['meeting_key'] AS meeting_key,
        texts['location'] AS location, instants['date_start'] AS date_start, instants['date_end'] AS date_end,
        texts['session_type'] AS session_type, texts['session_name'] AS session_name,
        integers['country_key'] AS country_key, texts['country_code'] AS country_code,
        texts['country_name'] AS country_name, integers['circuit_key'] AS circuit_key,
        texts['circuit_short_name'] AS circuit_short_name, texts['gmt_offset'] AS gmt_offset,
        try_cast(integers['year'] AS INT) AS session_year,
        CASE WHEN regexp_full_match(gmt_offset, '[+-]?\d\d:\d\d:\d\d') THEN if(gmt_offset[1] = '-', -1, 1)
            * (gmt_offset[-8:-7]::INT * 3600 + gmt_offset[-5:-4]::INT * 60 + gmt_offset[-2:]::INT) END AS offset_seconds
    FROM response_records
    WHERE endpoint = 'sessions' AND session_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_key ORDER BY response_id DESC, record_index DESC) = 1
)
SELECT *,
    strftime(make_timestamp(epoch_us(date_start)) + to_seconds(offset_seconds), '%Y-%m-%d %H:%M:%S') AS local_start,
    strftime(make_timestamp(epoch_us(date_end)) + to_seconds(offset_seconds), '%Y-%m-%d %H:%M:%S') AS local_end
FROM sessions
