SELECT *
FROM (@clean_visits)
WHERE patient_id IS NOT NULL AND treatment IS NOT NULL AND sessions IS NOT NULL
QUALIFY count(diagnoses) OVER (PARTITION BY patient_id, treatment, sessions) > 0
  AND row_number() OVER (
    PARTITION BY patient_id, treatment, sessions, diagnoses ORDER BY row_id
  ) = 1
