SELECT date_trunc('month', event_date)::DATE AS month_start, count(*) AS n_rows,
    count(DISTINCT event_id) AS n_events, count(DISTINCT zone) AS n_zones,
    sum(response_time_in_minutes)::BIGINT AS total_minutes,
    count(*) FILTER (tavg IS NULL OR prcp IS NULL) AS n_without_weather,
    count(*) FILTER (accident_count > 0) AS n_with_crashes
FROM training_frame
JOIN service_calls USING (row_id)
GROUP BY ALL
