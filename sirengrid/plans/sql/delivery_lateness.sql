SELECT table_name, (received_at::DATE - event_date)::INT AS days_late, count(*) AS n_rows,
    sum(n_rows) OVER (PARTITION BY table_name ORDER BY days_late)
        / sum(n_rows) OVER (PARTITION BY table_name) AS cumulative_share
FROM (
    SELECT 'service_calls' AS table_name, event_date, received_at FROM typed_call_rows
    UNION ALL
    SELECT 'crashes', event_date, received_at FROM typed_crash_rows
)
WHERE event_date IS NOT NULL
GROUP BY table_name, days_late
