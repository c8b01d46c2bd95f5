SELECT
  regexp_replace(piece, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS site,
  count(*) AS n,
  avg(sessions) AS mean_sessions,
  rank() OVER (ORDER BY avg(sessions)) AS mean_rank
FROM (
  SELECT sessions, unnest(string_split(coalesce(sites, 'Bilinmiyor'), ',')) AS piece
  FROM (@collapse_episodes)
)
GROUP BY 1
