SELECT row_id, event_date, zone, minutes AS response_time_in_minutes, prcp, tavg
FROM located_call_rows
LEFT JOIN station_weather USING (event_date)
