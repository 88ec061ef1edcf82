SELECT coalesce(class, 'all') AS event_class, coalesce(cluster, 'all') AS cluster_label,
    count(*) AS n_rows, avg(residual) AS bias, avg(abs(residual)) AS mae,
    sqrt(avg(residual ^ 2)) AS rmse,
    if(min(actual) < max(actual), 1 - avg(residual ^ 2) / var_pop(actual), NULL) AS r2
FROM (
    SELECT *, coalesce(event_type_value::VARCHAR, 'unknown') AS class,
        coalesce(cluster_prediction::VARCHAR, 'unknown') AS cluster
    FROM judged_score_rows
)
GROUP BY CUBE (class, cluster)
HAVING count(*) > 0
