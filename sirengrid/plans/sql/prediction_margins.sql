WITH errors AS (
    SELECT event_type_value, day_of_year, ceil(abs(residual) * 60)::BIGINT AS seconds
    FROM judged_score_rows
),
margins AS (
    SELECT event_type_value, count(*) AS n_past,
        list_sort(list(seconds))[(9 * n_past + 9) // 10] AS margin_seconds
    FROM errors
    WHERE day_of_year < 183
    GROUP BY event_type_value
)
SELECT event_type_value, n_past, margin_seconds, count(*) FILTER (day_of_year >= 183) AS n_later,
    avg((seconds <= margin_seconds)::INT) FILTER (day_of_year >= 183) AS later_coverage
FROM margins
JOIN errors USING (event_type_value)
GROUP BY event_type_value, n_past, margin_seconds
