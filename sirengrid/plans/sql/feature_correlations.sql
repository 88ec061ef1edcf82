SELECT unnest(['tavg', 'prcp', 'event_type_value', 'zone', 'day_of_year']) AS feature, n_rows,
    nullif(unnest(correlations), 'NaN') AS correlation
FROM (
    SELECT count(*) AS n_rows,
        [
            corr(tavg, y), corr(prcp, y), corr(event_type_value, y), corr(zone, y),
            corr(day_of_year, y)
        ] AS correlations
    FROM (SELECT *, response_time_in_minutes AS y FROM training_frame)
    WHERE tavg IS NOT NULL AND prcp IS NOT NULL
)
