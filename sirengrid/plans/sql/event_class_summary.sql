SELECT event_type_value, count(*) AS n_rows, count(DISTINCT typ_desc) AS n_types,
    count(DISTINCT zone) AS n_zones, avg(response_time_in_minutes) AS avg_response_time,
    quantile_disc(response_time_in_minutes, 0.5) AS median_response_time,
    avg(accident_count) AS avg_accident_count, avg(tavg) AS avg_tavg, avg(prcp) AS avg_prcp,
    count(*) FILTER (tavg IS NULL OR prcp IS NULL) AS n_without_weather
FROM training_frame
GROUP BY ALL
