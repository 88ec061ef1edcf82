-- Calls that state a type, a date and a point, and took a minute or more.
SELECT *
FROM typed_call_rows
WHERE seconds >= 60
    AND incident_date <> '' AND typ_desc <> '' AND latitude <> '' AND longitude <> ''
