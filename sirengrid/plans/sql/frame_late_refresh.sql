WITH early_counts AS (
    SELECT event_date, zone, count(*) AS n
    FROM typed_crash_rows
    WHERE year(event_date) >= 2018 AND received_at < TIMESTAMP '2020-07-01'
    GROUP BY ALL
)
SELECT row_id, if(received_at < TIMESTAMP '2020-07-01', 'updated', 'inserted') AS change_kind,
    event_date, zone, if(change_kind = 'updated', coalesce(n, 0), NULL) AS old_accident_count,
    accident_count, response_time_in_minutes
FROM training_frame
JOIN service_calls USING (row_id)
LEFT JOIN early_counts USING (event_date, zone)
WHERE old_accident_count IS DISTINCT FROM accident_count
