-- The true curves, which lap_time_density_curves comes within 0.4 % of.
WITH laps AS (
    SELECT circuit_id, least(lap_ms, 200000) / 1000 AS seconds
    FROM lap_times JOIN races USING (race_id) WHERE lap_ms IS NOT NULL
), curves AS (
    SELECT circuit_id, count(*) AS value_count, min(seconds) AS lowest, max(seconds) AS highest,
        stddev_samp(seconds) * pow(count(*), -0.2) AS bandwidth
    FROM laps GROUP BY circuit_id HAVING lowest < highest
), grid AS (
    SELECT *, lowest + point_index * (highest - lowest) / 199 AS x_value
    FROM (SELECT *, unnest(range(200))::INT AS point_index FROM curves)
)
SELECT circuit_id, point_index, x_value, value_count, bandwidth,
    avg(exp(-pow((x_value - seconds) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM grid JOIN laps USING (circuit_id)
GROUP BY ALL
