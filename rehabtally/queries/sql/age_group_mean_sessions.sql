SELECT "position", age_group, count(sessions) AS n_episodes, avg(sessions) AS mean_sessions
FROM (@age_groups)
LEFT JOIN (@collapse_episodes) ON age > above AND age <= up_to
GROUP BY ALL
