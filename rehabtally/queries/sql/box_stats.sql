WITH lengths AS (SELECT 0 AS grp, sessions AS value FROM (@collapse_episodes))
SELECT * EXCLUDE (grp) REPLACE (coalesce(n, 0) AS n, coalesce(n_outliers, 0) AS n_outliers)
FROM (SELECT 0 AS grp)
LEFT JOIN (@boxes(lengths)) USING (grp)
