SELECT row_id, event_id, event_date, nullif(precinct, '') AS precinct,
    nullif(typ_desc, '') AS typ_desc, dispatched_at, arrived_at, closed_at,
    lat AS latitude, lon AS longitude, received_at
FROM typed_call_rows
