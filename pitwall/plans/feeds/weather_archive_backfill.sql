-- uses: weather_records
SELECT * EXCLUDE (response_id) FROM weather_records
