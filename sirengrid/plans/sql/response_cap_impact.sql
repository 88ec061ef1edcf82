SELECT zone, count(*) AS n_calls, count(*) FILTER (minutes >= 10) AS n_slow,
    n_slow / n_calls AS slow_share, avg(minutes) AS avg_uncapped,
    avg(minutes) FILTER (minutes < 10) AS avg_capped,
    list_sort(list(minutes))[(9 * n_calls + 9) // 10] AS p90_response_time,
    max(minutes) AS max_response_time
FROM located_call_rows
GROUP BY zone
