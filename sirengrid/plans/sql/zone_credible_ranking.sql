WITH zones AS (
    SELECT zone, count(*) AS n_calls, avg(minutes) AS avg_response_time, avg(ln(minutes)) AS own,
        sum(ln(minutes) ^ 2) - sum(ln(minutes)) ^ 2 / n_calls AS squares
    FROM located_call_rows
    GROUP BY zone
),
city AS (
    SELECT sum(n_calls) AS n, sum(n_calls * own) / n AS mean,
        sum(squares) / nullif(n - count(*), 0) AS noise,
        (sum(n_calls * own ^ 2) - n * mean ^ 2 - (count(*) - 1) * noise)
            / nullif(n - sum(n_calls ^ 2) / n, 0) AS signal
    FROM zones
)
SELECT zone, n_calls, avg_response_time, exp(own) AS typical_response_time,
    CASE WHEN signal > 0 THEN signal / (signal + noise / n_calls) ELSE 0 END AS credibility,
    round(exp(mean + credibility * (own - mean)), 9) AS credible_response_time,
    row_number() OVER (ORDER BY credible_response_time, zone)::INT AS best_rank
FROM zones, city
