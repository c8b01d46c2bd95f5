SELECT x_name, x, sessions, count(*) AS n
FROM (@collapse_episodes)
UNPIVOT (x FOR x_name IN (age, minutes))
GROUP BY ALL
