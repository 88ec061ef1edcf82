WITH numbered AS (
    SELECT file_id, generate_subscripts(lines, 1)::INT AS line_no,
        regexp_replace(unnest(lines), '\r$', '') AS line
    FROM (
        SELECT file_id, string_split(regexp_replace(csv_text, '^\x{FEFF}', ''), chr(10)) AS lines
        FROM crash_files
    )
),
split AS (
    SELECT *,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            regexp_replace(field, '^"(.*)"$', '\1')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM numbered
),
picked AS (
    SELECT body.file_id, body.line_no,
        list_sort([name FOR name IN head.fields IF name IN ('CRASH DATE', 'LATITUDE', 'LONGITUDE')])
            = ['CRASH DATE', 'LATITUDE', 'LONGITUDE'] AS good_header,
        len(body.fields) = len(head.fields) AS good_line,
        body.fields[list_position(head.fields, 'CRASH DATE')] AS date_text,
        body.fields[list_position(head.fields, 'LATITUDE')] AS lat_text,
        body.fields[list_position(head.fields, 'LONGITUDE')] AS lon_text
    FROM split AS body
    JOIN split AS head ON head.file_id = body.file_id AND head.line_no = 1
    WHERE body.line_no > 1 AND body.line <> ''
),
typed AS (
    SELECT *, as_date(date_text) AS day, as_number(lat_text) AS lat, as_number(lon_text) AS lon
    FROM picked
)
SELECT file_id, line_no,
    CASE
        WHEN good_header IS NOT TRUE THEN 'bad_header'
        WHEN good_line IS NOT TRUE THEN 'bad_line'
        WHEN day IS NULL OR lat IS NULL OR lon IS NULL THEN 'bad_value'
        ELSE 'ok'
    END AS status,
    if(status = 'ok', day, NULL) AS event_date,
    if(status = 'ok', lat, NULL) AS latitude,
    if(status = 'ok', lon, NULL) AS longitude
FROM typed
