SELECT grid_level, as_cell(lat, lon, cell_size, n_columns, n_rows) AS cell_id, cell_size,
    count(*) AS n_calls, avg(minutes) AS avg_response_time
FROM (
    SELECT lat, lon, minutes, unnest([0, 1, 2, 3]) AS grid_level,
        unnest([0.0025, 0.005, 0.01, 0.02])::DOUBLE AS cell_size,
        unnest([223, 112, 56, 28]) AS n_columns, unnest([168, 84, 42, 21]) AS n_rows
    FROM located_call_rows
)
WHERE cell_id IS NOT NULL
GROUP BY ALL
