SELECT row_id, event_id,
    CASE
        WHEN (
            incident_date <> '' AND typ_desc <> '' AND disp_ts <> '' AND arrivd_ts <> ''
            AND latitude <> '' AND longitude <> ''
        ) IS NOT TRUE THEN 'missing_field'
        WHEN seconds IS NULL THEN 'bad_time'
        WHEN seconds < 60 THEN 'not_positive'
        WHEN lat IS NULL OR lon IS NULL THEN 'bad_point'
        WHEN zone IS NULL THEN 'off_grid'
        WHEN event_date IS NULL THEN 'bad_date'
        WHEN seconds >= 600 THEN 'over_cap'
        WHEN tavg IS NULL OR prcp IS NULL THEN 'no_weather'
    END AS reason
FROM typed_call_rows
LEFT JOIN station_weather USING (event_date)
WHERE reason IS NOT NULL
