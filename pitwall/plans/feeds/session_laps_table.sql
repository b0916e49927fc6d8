-- uses: response_records
WITH laps AS (
    SELECT response_id, record_index, integers['meeting_key'] AS meeting_key, integers['session_key'] AS session_key,
        try_cast(integers['driver_number'] AS INT) AS driver_number,
        try_cast(integers['lap_number'] AS INT) AS lap_number, instants['date_start'] AS date_start,
        numbers['lap_duration'] AS lap_duration, numbers['duration_sector_1'] AS duration_sector_1,
        numbers['duration_sector_2'] AS duration_sector_2, numbers['duration_sector_3'] AS duration_sector_3,
        numbers['st_speed'] AS st_speed,
        CASE WHEN json_type(record, 'is_pit_out_lap') = 'BOOLEAN'
            THEN json_extract_string(record, 'is_pit_out_lap') = 'true' END AS is_pit_out_lap,
        CASE WHEN regexp_full_match(json_extract(record, 'segments_sector_1')::VARCHAR, '\[(-?\d+|null|,)*\]')
            THEN try_cast(json_extract(record, 'segments_sector_1') AS INT[]) END AS segments_sector_1
    FROM response_records WHERE endpoint = 'laps'
), names AS (
    SELECT integers['session_key'] AS session_key, integers['driver_number'] AS driver_number,
        texts['full_name'] AS full_name, texts['team_name'] AS team_name
    FROM response_records WHERE endpoint = 'drivers'
    QUALIFY row_number() OVER (PARTITION BY session_key, driver_number ORDER BY response_id DESC, record_index DESC) = 1
)
SELECT laps.*, full_name, team_name FROM laps LEFT JOIN names USING (session_key, driver_number)
