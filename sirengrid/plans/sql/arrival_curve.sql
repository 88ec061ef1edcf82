SELECT *, 1 - product(1 - n_reached / n_waiting) OVER so_far AS share_reached,
    sum(n_reached) OVER so_far
        / nullif(sum(n_reached) OVER (PARTITION BY event_type_value), 0) AS share_of_answered
FROM (
    SELECT event_type_value, minute, count(arrived_at) AS n_reached,
        count(*) FILTER (arrived_at IS NULL) AS n_closed,
        (sum(count(*)) OVER (PARTITION BY event_type_value ORDER BY minute DESC))::BIGINT AS n_waiting
    FROM (
        SELECT event_type_value, arrived_at,
            date_diff('second', dispatched_at, coalesce(arrived_at, closed_at)) AS waited,
            least(waited // 60, 1440)::INT AS minute
        FROM typed_call_rows
    )
    WHERE waited >= 0
    GROUP BY event_type_value, minute
)
WINDOW so_far AS (PARTITION BY event_type_value ORDER BY minute)
