SELECT row_id,
    CASE
        WHEN min(COLUMNS(* EXCLUDE row_id)) OVER () = max(COLUMNS(* EXCLUDE row_id)) OVER () THEN 0
        ELSE (COLUMNS(* EXCLUDE row_id) - avg(COLUMNS(* EXCLUDE row_id)) OVER ())
            / stddev_samp(COLUMNS(* EXCLUDE row_id)) OVER ()
    END AS "scaled_\0"
FROM (
    SELECT row_id, event_type_value, zone, day_of_year, tavg, prcp, accident_count
    FROM training_frame
    WHERE tavg IS NOT NULL AND prcp IS NOT NULL
)
