SELECT typ_desc,
    if(n_before > 0, row_number() OVER (PARTITION BY n_before > 0 ORDER BY typ_desc) - 1, -1)::INT
        AS event_type_index,
    event_type_value, n_before, n_since
FROM (
    SELECT typ_desc, event_type_value, count(*) FILTER (year(event_date) < 2020) AS n_before,
        count(*) FILTER (year(event_date) >= 2020) AS n_since
    FROM usable_call_rows
    WHERE event_date IS NOT NULL
    GROUP BY ALL
)
