WITH episodes AS (@collapse_episodes), bins AS (
  SELECT
    min(sessions) - if(min(sessions) = max(sessions), 0.5, 0) AS lo,
    max(sessions) + if(min(sessions) = max(sessions), 0.5, 0) AS hi,
    unnest(range(30))::INT AS bin
  FROM episodes
  HAVING count(*) > 0
)
SELECT
  bin,
  lo + bin * (hi - lo) / 30 AS bin_low,
  lo + (bin + 1) * (hi - lo) / 30 AS bin_high,
  (SELECT count(*) FROM episodes WHERE least(floor(30 * (sessions - lo) / (hi - lo)), 29) = bin)
    AS n
FROM bins
