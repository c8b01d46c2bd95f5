WITH courses AS (
  SELECT row_number() OVER (ORDER BY patient_id, treatment) AS id, split, inputs.*
  FROM (@model_input) AS inputs
  JOIN (@train_test_split) USING (patient_id, treatment)
), training AS (FROM courses WHERE split = 'train')
SELECT patient_id, treatment, * EXCLUDE (id, patient_id, treatment)
FROM courses
JOIN (@encoded(courses)) USING (id)
