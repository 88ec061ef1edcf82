WITH winners AS (
    SELECT collision_id, change_kind, as_date(crash_date) AS event_date,
        as_number(latitude) AS lat, as_number(longitude) AS lon
    FROM crash_revisions
    WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY collision_id ORDER BY revised_at DESC, revision_id DESC
    ) = 1
),
reports AS (
    SELECT event_date, zone, true AS was_there,
        collision_id NOT IN (SELECT collision_id FROM winners) AS is_there
    FROM typed_crash_rows
    UNION ALL
    SELECT event_date, as_cell(lat, lon, 0.01, 56, 42), false, true
    FROM winners
    WHERE change_kind = 'upsert'
)
SELECT event_date, zone, count(*) FILTER (was_there) AS old_count,
    count(*) FILTER (is_there) AS accident_count
FROM reports
WHERE year(event_date) >= 2018 AND zone IS NOT NULL
GROUP BY ALL
