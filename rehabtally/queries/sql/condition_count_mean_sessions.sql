SELECT condition_count, count(*) AS n_episodes, avg(sessions) AS mean_sessions
FROM (@collapse_episodes)
GROUP BY condition_count
