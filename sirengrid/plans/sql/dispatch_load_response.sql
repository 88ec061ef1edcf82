SELECT precinct, open_calls, count(*) AS n_calls, avg(minutes) AS avg_response_time
FROM (
    SELECT c.row_id, c.precinct, c.minutes, count(other.row_id) AS open_calls
    FROM located_call_rows AS c
    LEFT JOIN located_call_rows AS other
        ON other.precinct = c.precinct
        AND other.dispatched_at < c.dispatched_at
        AND other.closed_at > c.dispatched_at
    WHERE c.precinct <> ''
    GROUP BY ALL
)
GROUP BY ALL
