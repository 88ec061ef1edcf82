WITH calls AS (
    SELECT * FROM located_call_rows WHERE contains(typ_desc, 'VEHICLE ACCIDENT')
),
candidates AS (
    SELECT DISTINCT row_id, collision_id,
        2 * 6371000 * asin(sqrt(
            sin(radians(k.lat - c.lat) / 2) ^ 2
            + cos(radians(c.lat)) * cos(radians(k.lat)) * sin(radians(k.lon - c.lon) / 2) ^ 2
        )) AS metres
    FROM calls AS c
    JOIN typed_crash_rows AS k USING (event_date)
    WHERE k.zone IS NOT NULL AND metres <= 500
)
SELECT row_id, event_date, count(metres) AS n_candidates,
    first(collision_id ORDER BY metres, collision_id) AS collision_id, min(metres) AS distance_m
FROM calls
LEFT JOIN candidates USING (row_id)
GROUP BY row_id, event_date
