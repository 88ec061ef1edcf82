SELECT day_of_year, count(*) AS n_rows, avg(actual) AS avg_response_time,
    max(day_of_year) OVER () AS last_day
FROM typed_score_rows
WHERE day_of_year IS NOT NULL AND actual IS NOT NULL
GROUP BY day_of_year
