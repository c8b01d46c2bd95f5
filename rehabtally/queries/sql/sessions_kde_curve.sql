WITH lengths AS (
  SELECT sessions, count(*) AS weight FROM (@collapse_episodes) GROUP BY sessions
), grid AS (
  SELECT *, lo + point * (hi - lo) / 199 AS x
  FROM (
    SELECT
      count(*) AS n,
      min(sessions) AS lo,
      max(sessions) AS hi,
      stddev_samp(sessions) * n ** -0.2 AS h,
      unnest(range(200))::INT AS point
    FROM (@collapse_episodes)
    HAVING lo < hi
  )
)
SELECT point, x, @flushed(height) AS density, density * n * (hi - lo) / 30 AS scaled
FROM (SELECT *, (SELECT @kernel_mean FROM lengths) AS height FROM grid)
