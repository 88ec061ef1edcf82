SELECT accident_count, count(*) AS n_calls, count(DISTINCT (zone, event_date)) AS n_zone_days,
    avg(response_time_in_minutes) AS avg_response_time,
    avg(response_time_in_minutes - usual) AS avg_excess
FROM (
    SELECT *, avg(response_time_in_minutes) OVER (PARTITION BY zone, event_type_value) AS usual
    FROM training_frame
)
GROUP BY ALL
