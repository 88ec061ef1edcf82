SELECT list_year,
    (row_number() OVER (PARTITION BY list_year ORDER BY accident_count DESC, event_date, zone))::INT
        AS hotspot_rank,
    event_date, zone, accident_count
FROM (SELECT unnest([0, year(event_date)])::INT AS list_year, * FROM crash_zone_counts)
QUALIFY hotspot_rank <= 10
