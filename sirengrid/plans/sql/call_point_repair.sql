WITH placed AS (
    SELECT row_id, zone, try_cast(lat AS FLOAT) AS lat, try_cast(lon AS FLOAT) AS lon,
        as_integer(geo_x)::DOUBLE AS x, as_integer(geo_y)::DOUBLE AS y
    FROM typed_call_rows
),
known AS (
    SELECT x, y, lat, lon, zone
    FROM placed
    WHERE zone IS NOT NULL
    GROUP BY x, y, lat, lon, zone
    QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY count(*) DESC, lat, lon) = 1
),
nearest AS (
    SELECT row_id, lost.x + lost.y IS NULL AS lacks_position, known.lat AS latitude,
        known.lon AS longitude, known.zone,
        sqrt((lost.x - known.x) ^ 2 + (lost.y - known.y) ^ 2) AS map_distance
    FROM (SELECT * FROM placed WHERE zone IS NULL) AS lost
    LEFT JOIN known ON (lost.x - known.x) ^ 2 + (lost.y - known.y) ^ 2 <= 625
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY map_distance, known.x, known.y) = 1
)
SELECT row_id,
    CASE
        WHEN lacks_position THEN 'no_position'
        WHEN map_distance IS NULL THEN 'no_match'
        WHEN map_distance = 0 THEN 'same_place'
        ELSE 'nearby'
    END AS status,
    latitude, longitude, zone, map_distance
FROM nearest
