SELECT CASE WHEN prcp <= 0 THEN 'dry' WHEN prcp < 0.5 THEN 'light' ELSE 'heavy' END AS rain_band,
    (10 * floor(tavg / 10))::INT AS temperature_band, count(*) AS n_calls,
    count(DISTINCT event_date) AS n_days, n_calls / n_days AS calls_per_day,
    avg(response_time_in_minutes) AS avg_response_time,
    avg((response_time_in_minutes >= 10)::INT) AS slow_share
FROM calls_with_weather
WHERE prcp IS NOT NULL AND tavg IS NOT NULL
GROUP BY rain_band, temperature_band
