SELECT
  row_id,
  generate_subscripts(items, 1)::INT AS "position",
  unnest(items) AS item,
  conditions IS NULL AS is_filled,
  patient_id,
  treatment,
  sessions
FROM (SELECT *, string_split(coalesce(conditions, 'Bilinmiyor'), ',') AS items FROM (@clean_visits))
