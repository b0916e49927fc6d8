-- uses: response_records, session_laps_table
WITH positions AS (
    SELECT integers['session_key'] AS session_key, try_cast(integers['driver_number'] AS INT) AS driver_number,
        instants['date'] AS measured_at, numbers['x'] AS x, numbers['y'] AS y, numbers['z'] AS z
    FROM response_records
    WHERE endpoint = 'location' AND session_key IS NOT NULL AND driver_number IS NOT NULL AND measured_at IS NOT NULL
        AND x IS NOT NULL AND y IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY session_key, driver_number, measured_at ORDER BY response_id DESC, record_index DESC) = 1
), steps AS (
    SELECT *, sqrt(pow(x - lag(x) OVER trace, 2) + pow(y - lag(y) OVER trace, 2)) AS step_distance,
        step_distance / ((epoch_us(measured_at) - lag(epoch_us(measured_at)) OVER trace) / 1e6) AS speed
    FROM positions WINDOW trace AS (PARTITION BY session_key, driver_number ORDER BY measured_at)
)
SELECT *,
    coalesce(sum(step_distance) OVER (PARTITION BY session_key, driver_number ORDER BY measured_at), 0) AS total_distance,
    (SELECT max(lap_number) FROM session_laps_table lap
        WHERE lap.session_key = steps.session_key AND lap.driver_number = steps.driver_number
            AND date_start <= measured_at
            AND epoch_us(measured_at) < epoch_us(date_start) + round(lap_duration * 1e6)::HUGEINT) AS lap_number
FROM steps
