WITH cells AS (@screened_values)
SELECT
  grp AS column_name,
  coalesce(box.n, 0) AS n,
  q1,
  q3,
  coalesce(box.n_outliers, 0) AS n_outliers,
  100 * box.n_outliers / nullif(box.n, 0) AS "percent"
FROM (SELECT unnest(['age', 'sessions', 'minutes']) AS grp)
LEFT JOIN (@boxes(cells)) AS box USING (grp)
