SELECT
  message_id, row_id, entered_at, patient_id, treatment, sessions, minutes, condition_count,
  CASE
    WHEN voided THEN 'voided'
    WHEN patient_id IS NULL THEN 'no_patient'
    WHEN treatment IS NULL THEN 'no_treatment'
    WHEN sessions IS NULL THEN 'no_sessions'
    ELSE 'ok'
  END AS status
FROM (@cleaned_messages)
