SELECT zone, cell_lat, cell_lon, borough, mean_income, mean_income // 1000 AS request_time,
    avg(minutes) AS avg_response_time
FROM city_zones
LEFT JOIN located_call_rows USING (zone)
GROUP BY ALL
