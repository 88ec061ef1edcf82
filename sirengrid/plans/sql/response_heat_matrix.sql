SELECT event_type_value, grid_row, cell_lat, sum(n)::BIGINT AS n_calls,
    list(mean ORDER BY grid_column) AS avg_response_times
FROM (
    SELECT event_type_value, grid_row, cell_lat, grid_column, count(row_id) AS n,
        avg(response_time_in_minutes) AS mean
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS event_type_value FROM city_zones)
    LEFT JOIN training_frame USING (zone, event_type_value)
    GROUP BY ALL
)
GROUP BY ALL
