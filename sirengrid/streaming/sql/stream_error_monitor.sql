SELECT zone, count(*) AS n_rows, avg(residual) AS bias, avg(abs(residual)) AS mae,
    sqrt(avg(residual ^ 2)) AS rmse, stddev_pop(actual) AS baseline_rmse,
    rmse - baseline_rmse > 1e-6 AS worse_than_mean
FROM (SELECT DISTINCT score_id, zone, actual, residual FROM judged_score_rows)
WHERE zone IS NOT NULL
GROUP BY zone
