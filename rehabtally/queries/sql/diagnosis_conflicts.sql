SELECT
  patient_id,
  treatment,
  sessions,
  count(*) AS n_records,
  count(DISTINCT record.diagnoses) AS n_diagnoses,
  episode.diagnoses AS kept_diagnoses,
  count(*) FILTER (record.diagnoses <> episode.diagnoses) AS n_overruled
FROM (@clean_visits) AS record
JOIN (@collapse_episodes) AS episode USING (patient_id, treatment, sessions)
GROUP BY ALL
HAVING n_diagnoses > 1
