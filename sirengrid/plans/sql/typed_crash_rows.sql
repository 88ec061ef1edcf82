-- Every crash report with its values read.
SELECT *, as_cell(lat, lon, 0.01, 56, 42) AS zone
FROM (
    SELECT *,
        as_date(crash_date) AS event_date,
        as_clock(crash_time) AS clock,
        as_number(latitude) AS lat,
        as_number(longitude) AS lon
    FROM crashes
)
