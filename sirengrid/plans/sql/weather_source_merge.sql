WITH calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS day
    FROM typed_weather_rows
),
taken AS (
    SELECT *
    FROM typed_weather_rows
    WHERE prcp IS NOT NULL AND tavg IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY weather_source, line_no) = 1
)
SELECT day AS event_date,
    CASE
        WHEN taken.event_date = day THEN weather_source
        WHEN taken.event_date < day THEN 'carried'
        ELSE 'none'
    END AS weather_source,
    taken.event_date AS observed_on, prcp, tavg
FROM calendar
ASOF LEFT JOIN taken ON day >= taken.event_date
