SELECT 'service_calls' AS table_name, count(*) AS n_rows,
    count(zone) FILTER (event_date IS NOT NULL) AS n_located,
    min(event_date) AS first_date, max(event_date) AS last_date
FROM typed_call_rows
UNION ALL
SELECT 'crashes', count(*), count(zone) FILTER (event_date IS NOT NULL),
    min(event_date), max(event_date)
FROM typed_crash_rows
