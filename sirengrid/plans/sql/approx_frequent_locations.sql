SELECT latitude, longitude, zone, count(*) AS approx_calls,
    (sum(approx_calls) OVER ())::BIGINT AS total_calls
FROM typed_call_rows
WHERE zone IS NOT NULL
GROUP BY latitude, longitude, zone
QUALIFY approx_calls * 1000 > total_calls
