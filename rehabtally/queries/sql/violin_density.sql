WITH lengths AS (
  SELECT condition_count AS grp, sessions AS value FROM (@collapse_episodes)
), grid AS (
  SELECT *, if(lo < hi, lo - 2 * h + point * (hi - lo + 4 * h) / 99, lo) AS x
  FROM (
    SELECT
      grp,
      min(value) AS lo,
      max(value) AS hi,
      if(lo < hi, stddev_samp(value) * count(*) ** -0.2, NULL) AS h,
      unnest(range(if(min(value) < max(value), 100, 1)))::INT AS point
    FROM lengths
    GROUP BY grp
  )
), curves AS (
  SELECT grp, point, x, @kernel_mean AS height
  FROM grid
  JOIN (SELECT grp, value AS sessions, count(*) AS weight FROM lengths GROUP BY ALL) USING (grp)
  GROUP BY grp, point, x
)
SELECT
  grp AS condition_count,
  point,
  x,
  @flushed(height) AS density,
  box.* EXCLUDE (grp, n_outliers)
FROM curves
JOIN (@boxes(lengths)) AS box USING (grp)
