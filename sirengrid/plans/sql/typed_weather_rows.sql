-- The lines of both weather sources that have a readable date.
SELECT *, (tmin + tmax) / 2 AS tavg
FROM (
    SELECT 'daily' AS weather_source, line_no, as_iso_date(obs_date) AS event_date,
        as_number(prcp) AS prcp, as_number(tmin) AS tmin, as_number(tmax) AS tmax
    FROM weather_daily
    UNION ALL
    SELECT 'sheet', line_no, as_date(sheet_day),
        as_number(precip_in_inches), as_number(low_in_f), as_number(high_in_f)
    FROM weather_sheet
)
WHERE event_date IS NOT NULL
