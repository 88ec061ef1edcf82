SELECT zone, count(*) AS n_rows, avg(prediction) AS avg_prediction,
    avg(actual) AS avg_response_time,
    avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude,
    (row_number() OVER (ORDER BY avg_prediction, zone))::INT AS best_rank,
    (row_number() OVER (ORDER BY avg_prediction DESC, zone))::INT AS worst_rank
FROM typed_score_rows
WHERE zone IS NOT NULL
GROUP BY zone
HAVING count(prediction) > 0
