SELECT event_type_value, urgency, stage, count(*) AS n_calls,
    count(*) FILTER (span > 86400) AS n_over_a_day, avg(least(span, 86400)) AS avg_seconds,
    list_sort(list(span))[(n_calls + 1) // 2] AS median_seconds,
    list_sort(list(span))[(9 * n_calls + 9) // 10] AS p90_seconds
FROM (
    SELECT event_type_value, coalesce(nullif(urgency, ''), 'unknown') AS urgency,
        unnest(['waiting', 'travel', 'on_scene']) AS stage,
        unnest([
            date_diff('second', as_time(add_ts), dispatched_at),
            seconds,
            date_diff('second', arrived_at, closed_at)
        ]) AS span
    FROM typed_call_rows
)
WHERE span >= 0
GROUP BY event_type_value, urgency, stage
