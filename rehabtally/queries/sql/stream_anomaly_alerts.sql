SELECT
  message_id, row_id, patient_id, treatment, sessions,
  sessions / nullif(mean_sessions, 0) AS ratio,
  (sessions - mean_sessions) / nullif(std_sessions, 0) AS zscore
FROM (@cleaned_messages)
JOIN (@treatment_stats) USING (treatment)
WHERE voided IS NOT true AND (abs(zscore) > 3 + 1e-9 OR ratio > 2 + 1e-9)
