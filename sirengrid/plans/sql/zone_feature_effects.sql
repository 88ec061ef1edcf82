SELECT zone, feature, count(*) AS n_rows,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
    if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
FROM (
    SELECT zone, response_time_in_minutes AS y,
        unnest(['tavg', 'prcp', 'accident_count']) AS feature,
        unnest([tavg, prcp, accident_count]) AS x
    FROM training_frame
    WHERE tavg IS NOT NULL AND prcp IS NOT NULL
)
GROUP BY ALL
