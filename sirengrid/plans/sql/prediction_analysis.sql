WITH predicted AS (
    SELECT 'model' AS predictor, NULL::DOUBLE AS baseline_value, actual, prediction
    FROM judged_score_rows
    UNION ALL
    SELECT 'mean', avg(actual) OVER () AS constant, actual, constant
    FROM judged_score_rows
    UNION ALL
    SELECT 'median', quantile_disc(actual, 0.5) OVER () AS constant, actual, constant
    FROM judged_score_rows
)
SELECT predictor, any_value(baseline_value) AS baseline_value, count(*) AS n_rows,
    sqrt(avg((actual - prediction) ^ 2)) AS rmse,
    avg(abs(actual - prediction)) AS mae,
    CASE
        WHEN min(actual) = max(actual) THEN NULL
        WHEN predictor = 'mean' THEN 0
        ELSE 1 - avg((actual - prediction) ^ 2) / var_pop(actual)
    END AS r2
FROM predicted
GROUP BY predictor
