-- Every row of the prediction log with its values read.
SELECT score_id,
    as_integer(event_type_value) AS event_type_value,
    as_integer(zone) AS zone,
    as_integer(day_of_year) AS day_of_year,
    as_number(tavg) AS tavg,
    as_number(prcp) AS prcp,
    as_integer(accident_count) AS accident_count,
    as_integer(cluster_prediction) AS cluster_prediction,
    as_number(prediction) AS prediction,
    as_number(response_time_in_minutes) AS actual,
    as_number(latitude) AS latitude,
    as_number(longitude) AS longitude
FROM scored_calls
