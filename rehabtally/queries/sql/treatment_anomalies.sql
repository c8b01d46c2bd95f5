SELECT
  patient_id, treatment, sessions, diff, ratio, zscore, age, minutes, condition_count,
  mean_sessions, mean_age, mean_minutes, mean_condition_count
FROM (@scored_episodes)
WHERE abs(zscore) > 3 + 1e-9 OR ratio > 2 + 1e-9
