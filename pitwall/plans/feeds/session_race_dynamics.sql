-- uses: response_records, session_laps_table
WITH feed AS (
    SELECT *, integers['session_key'] AS session_key, integers['driver_number'] AS driver_number,
        instants['date'] AS moment
    FROM response_records
), passes AS (
    SELECT DISTINCT session_key, epoch_us(moment) AS moment,
        integers['overtaking_driver_number'] AS ahead, integers['overtaken_driver_number'] AS behind
    FROM feed WHERE endpoint = 'overtakes'
), laps AS (
    SELECT *, epoch_us(date_start) + round(lap_duration * 1e6)::HUGEINT AS lap_end FROM session_laps_table
)
SELECT lap.response_id, lap.record_index, lap.session_key, lap.driver_number, full_name, team_name, lap_number,
    date_start, lap_duration, compound, tyre_age, track_temperature, rainfall, gap_to_leader,
    CASE WHEN lap_end IS NOT NULL THEN made END AS overtakes_made,
    CASE WHEN lap_end IS NOT NULL THEN suffered END AS overtakes_suffered
FROM laps lap
LEFT JOIN LATERAL (
    SELECT texts['compound'] AS compound, integers['tyre_age_at_start'] + lap_number - integers['lap_start'] AS tyre_age
    FROM feed
    WHERE endpoint = 'stints' AND feed.session_key = lap.session_key AND feed.driver_number = lap.driver_number
        AND lap_number BETWEEN integers['lap_start'] AND integers['lap_end']
    ORDER BY feed.response_id DESC, feed.record_index DESC LIMIT 1
) ON true
LEFT JOIN LATERAL (
    SELECT numbers['track_temperature'] AS track_temperature, numbers['rainfall'] AS rainfall FROM feed
    WHERE endpoint = 'weather' AND feed.session_key = lap.session_key AND moment <= date_start
    ORDER BY moment DESC, feed.response_id DESC, feed.record_index DESC LIMIT 1
) ON true
LEFT JOIN LATERAL (
    SELECT numbers['gap_to_leader'] AS gap_to_leader FROM feed
    WHERE endpoint = 'intervals' AND feed.session_key = lap.session_key AND feed.driver_number = lap.driver_number
        AND moment <= date_start
    ORDER BY moment DESC, feed.response_id DESC, feed.record_index DESC LIMIT 1
) ON true
LEFT JOIN LATERAL (
    SELECT count(*) FILTER (ahead = lap.driver_number) AS made, count(*) FILTER (behind = lap.driver_number) AS suffered
    FROM passes WHERE passes.session_key = lap.session_key AND moment >= epoch_us(date_start) AND moment < lap_end
) ON true
