SELECT collision_id, n_copies, status,
    if(status = 'kept', event_date, NULL) AS event_date,
    if(status = 'kept', lat, NULL)::FLOAT AS latitude,
    if(status = 'kept', lon, NULL)::FLOAT AS longitude,
    if(status = 'kept', zone, NULL) AS zone
FROM (
    SELECT collision_id, event_date, lat, lon, zone, count(*) AS n_copies,
        CASE
            WHEN (crash_date <> '' AND latitude <> '' AND longitude <> '') IS NOT TRUE
                THEN 'missing_field'
            WHEN event_date IS NULL THEN 'bad_date'
            WHEN year(event_date) < 2018 THEN 'too_old'
            WHEN lat IS NULL OR lon IS NULL THEN 'bad_point'
            WHEN lat = 0 THEN 'zero_latitude'
            WHEN zone IS NULL THEN 'off_grid'
            ELSE 'kept'
        END AS status
    FROM typed_crash_rows
    GROUP BY ALL
)
