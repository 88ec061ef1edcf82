WITH calendar AS (
    SELECT weather_source,
        unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
            AS event_date
    FROM typed_weather_rows
    GROUP BY weather_source
),
days AS (
    SELECT weather_source, event_date, count(line_no) AS n_lines,
        CASE
            WHEN n_lines = 0 THEN 'missing'
            WHEN count(DISTINCT (prcp, tmin, tmax)) > 1 THEN 'conflict'
            WHEN n_lines > 1 THEN 'repeat'
            WHEN count(prcp + tmin + tmax) = 0 THEN 'incomplete'
        END AS problem
    FROM calendar
    LEFT JOIN typed_weather_rows USING (weather_source, event_date)
    GROUP BY weather_source, event_date
)
SELECT weather_source, event_date, problem, n_lines, count(row_id) AS n_calls,
    n_calls * greatest(1, n_lines) AS joined_rows
FROM days
LEFT JOIN located_call_rows USING (event_date)
WHERE problem IS NOT NULL
GROUP BY weather_source, event_date, problem, n_lines
