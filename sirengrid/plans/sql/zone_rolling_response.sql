SELECT zone, event_date, count(*) AS n_calls, avg(minutes) AS avg_response_time,
    (sum(count(*)) OVER weeks)::BIGINT AS window_calls,
    sum(sum(minutes)) OVER weeks / window_calls AS window_avg_response_time
FROM located_call_rows
GROUP BY zone, event_date
WINDOW weeks AS (PARTITION BY zone ORDER BY event_date RANGE INTERVAL 27 DAYS PRECEDING)
