SELECT row_id, c.zone, dispatched_at, count(moment) AS n_crashes,
    first(collision_id ORDER BY moment, collision_id) AS collision_id
FROM located_call_rows AS c
LEFT JOIN (
    SELECT DISTINCT collision_id, zone, event_date + clock AS moment FROM typed_crash_rows
) AS k
    ON k.zone = c.zone AND abs(date_diff('second', moment, dispatched_at)) <= 1800
WHERE contains(typ_desc, 'VEHICLE ACCIDENT')
GROUP BY row_id, c.zone, dispatched_at
