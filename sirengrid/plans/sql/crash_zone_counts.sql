SELECT event_date, zone, count(*) AS accident_count
FROM typed_crash_rows
WHERE year(event_date) >= 2018 AND zone IS NOT NULL
GROUP BY ALL
