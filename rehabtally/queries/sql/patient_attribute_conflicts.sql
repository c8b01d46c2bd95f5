SELECT
  patient_id,
  column_name,
  count(DISTINCT value) AS n_values,
  @usual(value) AS usual_value,
  count(*) - list_max(map_values(histogram(value)))::BIGINT AS n_other
FROM visits
UNPIVOT (value FOR column_name IN (sex, blood_type, nationality))
WHERE patient_id IS NOT NULL
GROUP BY ALL
HAVING n_values > 1
