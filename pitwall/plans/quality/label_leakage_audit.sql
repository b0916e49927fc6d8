-- uses: constructor_model_table, constructor_season_table
WITH cells AS (
    SELECT 'constructor_model_table' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (race_id, constructor_id, result_id, nationality))::DOUBLE FROM constructor_model_table)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (target))))
    UNION ALL
    SELECT 'constructor_season_table', *
    FROM (SELECT COLUMNS(* EXCLUDE (series_id, constructor_id, nationality))::DOUBLE FROM constructor_season_table)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (target))))
), ranked AS (
    SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS middle_rank FROM cells
    WINDOW upwards AS (PARTITION BY table_name, feature ORDER BY round(value, 6) NULLS LAST)
), areas AS (
    SELECT table_name, feature,
        count(value) FILTER (target = 1) AS positive_count, count(value) FILTER (target = 0) AS negative_count,
        (sum(middle_rank) FILTER (target = 1 AND value IS NOT NULL) - positive_count * (positive_count + 1) / 2)
            / nullif(positive_count * negative_count, 0) AS roc_auc
    FROM ranked GROUP BY table_name, feature
)
SELECT *, coalesce(greatest(roc_auc, 1 - roc_auc) >= 0.99, false) AS is_suspect FROM areas
