SELECT row_id, event_date, zone, event_type_value, day_of_year, prcp, tavg, accident_count,
    response_time_in_minutes
FROM training_frame
