WITH features AS (
    SELECT generate_subscripts(names, 1) AS position, unnest(names) AS feature
    FROM (
        SELECT [
            'event_type_value', 'zone', 'day_of_year', 'tavg', 'prcp', 'accident_count',
            'response_time_in_minutes'
        ] AS names
    )
),
samples AS (
    SELECT is_old, generate_subscripts(numbers, 1) AS position, unnest(numbers) AS x
    FROM (
        SELECT true AS is_old, [
            as_number(event_type_value), as_number(zone), as_number(day_of_year), as_number(tavg),
            as_number(prcp), as_number(accident_count), as_number(response_time_in_minutes)
        ] AS numbers
        FROM scored_calls
        UNION ALL
        SELECT false, [
            event_type_value, zone, day_of_year, tavg, prcp, accident_count,
            response_time_in_minutes
        ]
        FROM training_frame
    )
),
gaps AS (
    SELECT *,
        count(*) FILTER (is_old) OVER up_to / nullif(count(*) FILTER (is_old) OVER whole, 0)
        - count(*) FILTER (NOT is_old) OVER up_to
            / nullif(count(*) FILTER (NOT is_old) OVER whole, 0) AS gap
    FROM samples
    WHERE x IS NOT NULL
    WINDOW whole AS (PARTITION BY position), up_to AS (PARTITION BY position ORDER BY x)
)
SELECT feature, count(x) FILTER (is_old) AS n_old, count(x) FILTER (NOT is_old) AS n_new,
    avg(x) FILTER (is_old) AS old_mean, avg(x) FILTER (NOT is_old) AS new_mean,
    max(abs(gap)) AS max_gap
FROM features
LEFT JOIN gaps USING (position)
GROUP BY feature
