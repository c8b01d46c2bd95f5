SELECT
  coalesce(department, 'Bilinmiyor') AS department,
  count(*) AS n_episodes,
  avg(sessions) AS mean_sessions
FROM (@collapse_episodes)
GROUP BY 1
