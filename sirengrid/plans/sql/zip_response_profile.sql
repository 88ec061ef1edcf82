WITH calls AS (
    SELECT DISTINCT item_id,
        date_diff('second', as_time(time_dispatch), as_time(time_arrive)) // 60 AS minutes,
        nullif(regexp_extract(zip_code, '^ *(\d{5})(-\d{4})? *$', 1), '') AS code
    FROM zip_calls
)
SELECT coalesce(code, 'unknown') AS zip_code, count(*) AS n_calls,
    avg(minutes) AS avg_response_time,
    quantile_disc(minutes, 0.5)::INT AS median_response_time,
    any_value(
        as_integer(count_receives_public_assistance) / nullif(as_integer(count_surveyed), 0)
    ) AS assistance_share
FROM calls
LEFT JOIN zip_profiles ON code = jurisdiction_name
WHERE minutes >= 1
GROUP BY code
