WITH cells AS (
    SELECT 'service_calls' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM service_calls)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'crashes', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM crashes)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'weather_daily', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM weather_daily)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS n_rows,
    count(*) - count(nullif(cell, '')) AS n_missing,
    count(DISTINCT nullif(cell, '')) AS n_distinct,
    CASE WHEN column_name NOT IN ('row_id', 'event_id', 'collision_id', 'line_no', 'received_at')
        THEN max(length(nullif(cell, '')))::INT
    END AS max_length
FROM cells
GROUP BY table_name, column_name
