SELECT patient_id, treatment, sessions, mean_sessions, std_sessions, diff, ratio, zscore
FROM (@scored_episodes)
