SELECT row_id, incident_date, typ_desc, latitude, longitude, minutes AS response_time_in_minutes
FROM usable_call_rows
