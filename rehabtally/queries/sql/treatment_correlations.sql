WITH pairs AS (
  SELECT {'treatment': treatment, 'predictor': predictor} AS grp, x, sessions AS y
  FROM (FROM (@collapse_episodes) QUALIFY count(*) OVER (PARTITION BY treatment) > 10)
  UNPIVOT INCLUDE NULLS (x FOR predictor IN (age, minutes, condition_count))
)
SELECT grp.treatment, grp.predictor, n, r, rho FROM (@correlations(pairs))
