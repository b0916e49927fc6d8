-- uses: constructor_race_table
-- The true curves, which constructor_density_curves comes within 0.4 % of.
WITH measures AS (
    SELECT COLUMNS(* EXCLUDE (race_id, constructor_id, result_id, series_id, circuit_id, finish_position, fastest_lap,
        fastest_lap_speed, nationality))::DOUBLE
    FROM constructor_race_table
), cells AS (
    UNPIVOT measures ON COLUMNS(*) INTO NAME column_name VALUE value
), curves AS (
    SELECT column_name, count(*) AS value_count, min(value) AS lowest, max(value) AS highest,
        stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
    FROM cells GROUP BY column_name HAVING lowest < highest
), grid AS (
    SELECT *, lowest + point_index * (highest - lowest) / 199 AS x_value
    FROM (SELECT *, unnest(range(200))::INT AS point_index FROM curves)
)
SELECT column_name, point_index, x_value, value_count, bandwidth,
    avg(exp(-pow((x_value - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM grid JOIN cells USING (column_name)
GROUP BY ALL
