SELECT floor(residual / 0.5)::BIGINT AS residual_bin, residual_bin / 2 AS bin_start,
    count(*) AS n_rows,
    sum(n_rows) OVER (ORDER BY residual_bin) / sum(n_rows) OVER () AS cumulative_share
FROM judged_score_rows
GROUP BY residual_bin
