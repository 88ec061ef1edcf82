SELECT zone, date_trunc('hour', dispatched_at) AS hour_start, count(*) AS n_calls,
    avg(minutes) AS avg_response_time, max(minutes) AS max_response_time,
    count(*) FILTER (minutes >= 10) AS n_slow
FROM located_call_rows
GROUP BY ALL
