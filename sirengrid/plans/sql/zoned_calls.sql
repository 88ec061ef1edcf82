SELECT row_id, event_date, typ_desc, lat::FLOAT AS latitude, lon::FLOAT AS longitude,
    minutes AS response_time_in_minutes, event_type_index, zone,
    lat::FLOAT::DOUBLE AS zone_lat, lon::FLOAT::DOUBLE AS zone_lon, day_of_year
FROM located_call_rows
JOIN (
    SELECT typ_desc, (row_number() OVER (ORDER BY typ_desc) - 1)::INT AS event_type_index
    FROM usable_call_rows
    GROUP BY typ_desc
) USING (typ_desc)
