SELECT patient_id, treatment, avg(sessions) AS sessions, @reduced_columns
FROM (@clean_visits)
WHERE patient_id IS NOT NULL AND treatment IS NOT NULL
GROUP BY ALL
