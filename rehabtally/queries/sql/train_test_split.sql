SELECT
  patient_id,
  treatment,
  sessions AS label,
  if(row_number() OVER (ORDER BY md5(concat_ws(':', 42, patient_id, treatment)))
     <= ceil(count(*) OVER () / 5), 'test', 'train') AS split
FROM (@collapse_courses)
WHERE sessions IS NOT NULL
