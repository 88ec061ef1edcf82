SELECT event_type_value, isodow(dispatched_at)::INT AS day_of_week,
    hour(dispatched_at)::INT AS hour_of_day, count(*) AS n_calls,
    n_calls / sum(n_calls) OVER (PARTITION BY event_type_value) AS share_of_class,
    avg(minutes) AS avg_response_time,
    list_sort(list(minutes))[(9 * n_calls + 9) // 10] AS p90_response_time
FROM located_call_rows
GROUP BY event_type_value, day_of_week, hour_of_day
