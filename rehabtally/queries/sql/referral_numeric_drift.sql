WITH cohorts AS (
  SELECT
    feature AS grp,
    coalesce(value, 0) AS value,
    count(value) FILTER (is_new) AS rows_with,
    count(value) FILTER (NOT is_new) AS rows_without
  FROM (
    SELECT false AS is_new, @numeric_inputs FROM (SELECT 1) LEFT JOIN (@model_input) ON true
    UNION ALL
    SELECT true, @numeric_inputs FROM (@referral_inputs)
  )
  GROUP BY 1, 2
)
SELECT
  grp AS feature,
  n_without AS n_old,
  n_with AS n_new,
  mean_without AS mean_old,
  mean_with AS mean_new,
  u, p, cohens_d, significant
FROM (@mann_whitney(cohorts))
