WITH gaps AS (
    SELECT *,
        dispatched_at - lag(dispatched_at) OVER (PARTITION BY zone ORDER BY dispatched_at) AS gap
    FROM located_call_rows
),
numbered AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 900 SECONDS) OVER (PARTITION BY zone ORDER BY dispatched_at)
            AS burst
    FROM gaps
)
SELECT zone, min(dispatched_at) AS first_dispatch, max(dispatched_at) AS last_dispatch,
    count(*) AS n_calls, count(DISTINCT event_id) AS n_events, avg(minutes) AS avg_response_time
FROM numbered
GROUP BY zone, burst
HAVING n_events >= 3
