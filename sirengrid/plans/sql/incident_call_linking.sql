WITH RECURSIVE latest AS MATERIALIZED (
    SELECT event_id, radio_code, as_time(add_ts) AS entered_at, arrived_at, lat, lon, zone
    FROM typed_call_rows
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC, row_id DESC) = 1
),
links AS MATERIALIZED (
    SELECT a.event_id, b.event_id AS other_id
    FROM latest AS a JOIN latest AS b USING (radio_code)
    WHERE radio_code <> '' AND a.zone IS NOT NULL AND b.zone IS NOT NULL
        AND abs(date_diff('second', a.entered_at, b.entered_at)) <= 900
        AND sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
            <= sin(200 / (2 * 6371000)) ^ 2
),
reached AS (
    SELECT event_id, event_id AS reached_id FROM latest
    UNION
    SELECT reached.event_id, other_id FROM reached JOIN links ON links.event_id = reached_id
),
members AS (
    SELECT event_id, incident_id, arrived_at,
        min(entered_at) OVER (PARTITION BY incident_id) AS first_call_at
    FROM latest
    JOIN (SELECT event_id, min(reached_id) AS incident_id FROM reached GROUP BY ALL) USING (event_id)
)
SELECT event_id, incident_id, count(*) OVER incident AS n_events, first_call_at,
    min(if(arrived_at >= first_call_at, date_diff('second', first_call_at, arrived_at), NULL))
        OVER incident AS first_arrival_seconds
FROM members
WINDOW incident AS (PARTITION BY incident_id)
