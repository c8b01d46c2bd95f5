WITH pairs AS (
  SELECT 0 AS grp, minutes AS x, sessions AS y
  FROM (SELECT 1) LEFT JOIN (@collapse_episodes) ON true
)
SELECT n, rho, @flushed(tail_p) AS p
FROM (SELECT *, @student_p(rho) AS tail_p FROM (@correlations(pairs)))
