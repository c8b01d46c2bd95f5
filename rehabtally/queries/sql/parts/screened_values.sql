SELECT
  patient_id,
  treatment,
  sessions,
  unnest(['age', 'sessions', 'minutes']) AS grp,
  unnest([age, sessions, minutes]) AS value
FROM (@collapse_episodes)
