SELECT
  *,
  if(sessions = 15 AND count(*) OVER (PARTITION BY treatment) = 1, 'Diğer', treatment)
    AS treatment_label,
  if(sessions = 15 AND count(diagnoses) OVER (PARTITION BY diagnoses) = 1, 'Diğer', diagnoses)
    AS diagnoses_label
FROM (@collapse_courses)
