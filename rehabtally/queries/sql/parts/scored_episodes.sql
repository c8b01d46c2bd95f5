SELECT
  *,
  abs(sessions - mean_sessions) AS diff,
  sessions / nullif(mean_sessions, 0) AS ratio,
  (sessions - mean_sessions) / nullif(std_sessions, 0) AS zscore
FROM (@collapse_episodes)
JOIN (@treatment_stats) USING (treatment)
