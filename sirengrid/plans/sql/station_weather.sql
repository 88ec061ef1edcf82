-- The station's first line for each date.
SELECT event_date, prcp, tavg
FROM typed_weather_rows
WHERE weather_source = 'daily'
QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY line_no) = 1
