SELECT floor(prediction / 0.5)::BIGINT AS predicted_bin, floor(actual)::BIGINT AS actual_bin,
    count(*) AS n_rows, n_rows / sum(n_rows) OVER (PARTITION BY predicted_bin) AS share_of_predicted
FROM judged_score_rows
GROUP BY predicted_bin, actual_bin
