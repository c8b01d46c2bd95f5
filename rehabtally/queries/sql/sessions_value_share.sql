SELECT
  sessions,
  sum(weight)::BIGINT AS n,
  sum(weight) / nullif(sum(sum(weight)) OVER (), 0) AS share,
  sessions = 15 AS is_standard
FROM (SELECT sessions, 1 AS weight FROM (@collapse_episodes) UNION ALL SELECT 15, 0)
GROUP BY sessions
