-- Reads the saved table finish_test_predictions. 2.935199 is the normal quantile for 5 % over 15 two-sided tests.
WITH models AS (
    SELECT unnest(names) AS model, generate_subscripts(names, 1) AS place
    FROM (SELECT ['linear', 'forest', 'boosted', 'boosted_plain', 'boosted_regularized', 'boosted_moderate'] AS names)
), errors AS (
    SELECT result_id, model, place, abs(predicted - finish_position) AS error
    FROM (UNPIVOT finish_test_predictions ON COLUMNS(* EXCLUDE (result_id, finish_position)) INTO NAME model VALUE predicted)
    JOIN models USING (model)
)
SELECT a.model, b.model AS other, count(*) AS row_count,
    avg(a.error - b.error) AS mae_difference,
    stddev_samp(a.error - b.error) / sqrt(count(*)) AS standard_error,
    avg((a.error < b.error)::INT) AS closer_share,
    CASE WHEN mae_difference < -2.935199 * standard_error THEN 'better'
        WHEN mae_difference > 2.935199 * standard_error THEN 'worse' ELSE 'alike' END AS verdict
FROM errors a JOIN errors b ON a.result_id = b.result_id AND a.place < b.place
GROUP BY a.model, b.model
