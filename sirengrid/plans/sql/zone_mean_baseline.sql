WITH history AS (
    SELECT zone, event_type_value, grouping(zone, event_type_value) AS coarseness, count(*) AS n,
        avg(response_time_in_minutes) AS mean
    FROM training_frame
    WHERE year(event_date) < 2020
    GROUP BY ROLLUP (event_type_value, zone)
    HAVING n > 0
)
SELECT row_id, response_time_in_minutes,
    CASE coarseness WHEN 0 THEN 'zone_class' WHEN 2 THEN 'class' WHEN 3 THEN 'city' ELSE 'none' END
        AS basis,
    coalesce(n, 0) AS n_history, mean AS prediction
FROM (
    SELECT row_id, response_time_in_minutes, unnest([zone, NULL, NULL]) AS zone,
        unnest([event_type_value, event_type_value, NULL]) AS event_type_value
    FROM training_frame
    WHERE year(event_date) >= 2020
) AS c
LEFT JOIN history AS h
    ON h.zone IS NOT DISTINCT FROM c.zone
    AND h.event_type_value IS NOT DISTINCT FROM c.event_type_value
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY coarseness NULLS LAST) = 1
