-- uses: constructor_race_table
WITH measures AS (
    SELECT COLUMNS(* EXCLUDE (race_id, constructor_id, result_id, series_id, circuit_id,
        finish_position, fastest_lap, fastest_lap_speed, nationality))::DOUBLE
    FROM constructor_race_table
), cells AS (
    SELECT * FROM measures UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), summary AS (
    SELECT column_name, count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_dev,
        min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
        quantile_cont(value, 0.75) AS p75, max(value) AS max_value
    FROM cells GROUP BY column_name
)
SELECT summary.*,
    count(*) FILTER (value < p25 - 1.5 * (p75 - p25) - 1e-9 OR value > p75 + 1.5 * (p75 - p25) + 1e-9) AS outlier_count
FROM summary JOIN cells USING (column_name)
GROUP BY ALL
