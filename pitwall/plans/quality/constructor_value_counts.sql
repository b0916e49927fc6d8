-- uses: constructor_race_table
WITH texts AS (
    SELECT finish_position, fastest_lap, fastest_lap_speed, nationality, target::VARCHAR AS target
    FROM constructor_race_table
)
SELECT column_name, value_text, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM (UNPIVOT texts ON COLUMNS(*) INTO NAME column_name VALUE value_text)
GROUP BY column_name, value_text
