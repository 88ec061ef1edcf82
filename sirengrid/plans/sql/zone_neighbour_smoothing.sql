WITH sums AS (
    SELECT zone, count(*) AS n, sum(response_time_in_minutes) AS total
    FROM training_frame
    GROUP BY zone
)
SELECT z.zone, coalesce(sum(n) FILTER (s.zone = z.zone), 0)::BIGINT AS n_calls,
    sum(n)::BIGINT AS block_calls, sum(total) / sum(n) AS smoothed_response_time,
    sum(total) FILTER (s.zone = z.zone) / sum(n) FILTER (s.zone = z.zone)
        - sum(total) FILTER (s.zone <> z.zone) / sum(n) FILTER (s.zone <> z.zone) AS local_excess
FROM city_zones AS z
JOIN sums AS s ON abs(s.zone // 42 - grid_column) <= 1 AND abs(s.zone % 42 - grid_row) <= 1
GROUP BY z.zone
