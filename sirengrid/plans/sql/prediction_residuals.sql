SELECT score_id, actual, prediction, residual, actual - avg(actual) OVER () AS mean_residual,
    actual - quantile_disc(actual, 0.5) OVER () AS median_residual
FROM judged_score_rows
