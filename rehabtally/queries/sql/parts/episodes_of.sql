SELECT patient_id, treatment, sessions, @reduced_columns
FROM $1
WHERE patient_id IS NOT NULL AND treatment IS NOT NULL AND sessions IS NOT NULL
GROUP BY ALL
