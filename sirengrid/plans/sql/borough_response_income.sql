SELECT borough, class AS event_type_value, mean_income, count(*) AS n_calls,
    avg(minutes) AS avg_response_time,
    list_sort(list(minutes))[(n_calls + 1) // 2] AS median_response_time,
    list_sort(list(minutes))[(9 * n_calls + 9) // 10] AS p90_response_time,
    avg(minutes) / any_value(city_mean) AS ratio_to_city
FROM (
    SELECT *, avg(minutes) OVER (PARTITION BY class) AS city_mean
    FROM (SELECT zone, minutes, unnest([event_type_value, -1]) AS class FROM located_call_rows)
)
JOIN city_zones USING (zone)
GROUP BY borough, class, mean_income
