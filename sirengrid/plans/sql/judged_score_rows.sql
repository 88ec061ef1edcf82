-- Scored calls that have both a prediction and an actual.
SELECT *, actual - prediction AS residual
FROM typed_score_rows
WHERE actual IS NOT NULL AND prediction IS NOT NULL
