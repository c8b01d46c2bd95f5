SELECT
  patient_id,
  treatment,
  sessions AS label,
  if(dense_rank() OVER (ORDER BY md5(concat_ws(':', 42, patient_id)))
     <= ceil(count(DISTINCT patient_id) OVER () / 5), 'test', 'train') AS split
FROM (@collapse_courses)
WHERE sessions IS NOT NULL
