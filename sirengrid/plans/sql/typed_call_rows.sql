-- Every dispatch row with its values read.
SELECT *,
    date_diff('second', dispatched_at, arrived_at) AS seconds,
    trunc(seconds / 60)::INT AS minutes,
    as_cell(lat, lon, 0.01, 56, 42) AS zone,
    CASE
        WHEN contains(typ_desc, 'AMBULANCE') THEN 0
        WHEN contains(typ_desc, 'VEHICLE ACCIDENT') THEN 1
        WHEN contains(typ_desc, 'FIRE') THEN 2
        ELSE 3
    END AS event_type_value
FROM (
    SELECT *,
        as_date(incident_date) AS event_date,
        as_time(disp_ts) AS dispatched_at,
        as_time(arrivd_ts) AS arrived_at,
        as_time(closng_ts) AS closed_at,
        as_number(latitude) AS lat,
        as_number(longitude) AS lon
    FROM service_calls
)
