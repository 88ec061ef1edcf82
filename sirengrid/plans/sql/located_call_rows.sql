-- Usable calls with a readable date and a zone.
SELECT *, dayofyear(event_date)::INT AS day_of_year
FROM usable_call_rows
WHERE event_date IS NOT NULL AND zone IS NOT NULL
