SELECT row_id, event_date, zone, typ_desc, lat::FLOAT AS latitude, lon::FLOAT AS longitude,
    minutes AS response_time_in_minutes, event_type_value, day_of_year, prcp, tavg,
    coalesce(accident_count, 0) AS accident_count
FROM located_call_rows
LEFT JOIN station_weather USING (event_date)
LEFT JOIN crash_zone_counts USING (event_date, zone)
WHERE minutes < 10
