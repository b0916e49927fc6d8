-- uses: response_records
WITH meetings AS (
    SELECT integers['meeting_key'] AS meeting_key, try_cast(integers['year'] AS INT) AS meeting_year,
        texts['meeting_name'] AS meeting_name, texts['country_name'] AS country_name, texts['location'] AS location
    FROM response_records WHERE endpoint = 'meetings' AND meeting_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meeting_key ORDER BY response_id DESC, record_index DESC) = 1
)
SELECT meeting_key, record_index, integers['session_key'] AS session_key, instants['date'] AS measured_at,
    numbers['air_temperature'] AS air_temperature, numbers['track_temperature'] AS track_temperature,
    numbers['humidity'] AS humidity, numbers['pressure'] AS pressure, numbers['rainfall'] AS rainfall,
    numbers['wind_direction'] AS wind_direction, numbers['wind_speed'] AS wind_speed,
    numbers['dew_point'] AS dew_point, meeting_year, meeting_name, country_name, location, response_id
FROM response_records JOIN meetings ON params = 'meeting_key=' || meeting_key
WHERE endpoint = 'weather'
