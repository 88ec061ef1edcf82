SELECT event_id, row_id, received_at, count(*) OVER (PARTITION BY event_id) AS n_versions,
    event_date, zone, event_type_value, minutes AS response_time_in_minutes
FROM typed_call_rows
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC, row_id DESC) = 1
