SELECT agency, source_id, event_type, place, dispatched_at,
    (date_diff('second', dispatched_at, arrived_at) // 60)::INT AS response_time_in_minutes
FROM (
    SELECT 'city' AS agency, row_id AS source_id, typ_desc AS event_type,
        nullif(latitude, '') || ',' || nullif(longitude, '') AS place, dispatched_at, arrived_at
    FROM typed_call_rows
    UNION ALL
    SELECT 'zip', item_id, type_code, zip_code, as_time(time_dispatch), as_time(time_arrive)
    FROM zip_calls
)
WHERE event_type <> '' AND place <> '' AND response_time_in_minutes >= 1
