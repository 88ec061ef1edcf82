SELECT zone, count(*) AS n_calls,
    list_sort(list(seconds))[(n_calls + 1) // 2] AS p50_seconds,
    list_sort(list(seconds))[(9 * n_calls + 9) // 10] AS p90_seconds,
    list_sort(list(seconds))[(99 * n_calls + 99) // 100] AS p99_seconds
FROM (SELECT unnest([zone, -1]) AS zone, seconds FROM located_call_rows)
GROUP BY zone
