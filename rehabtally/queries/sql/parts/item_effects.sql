-- The comparison for each stratum and item of the table $1(stratum, sessions, items).
WITH holders AS (
  SELECT stratum, item, sessions, count(*) AS n_holding
  FROM (SELECT stratum, sessions, unnest(items) AS item FROM $1)
  GROUP BY ALL
), cohorts AS (
  SELECT
    {'stratum': stratum, 'item': item} AS grp,
    sessions AS value,
    coalesce(n_holding, 0) AS rows_with,
    n_all - rows_with AS rows_without
  FROM (SELECT stratum, item FROM holders GROUP BY ALL HAVING sum(n_holding) > 5)
  JOIN (SELECT stratum, sessions, count(*) AS n_all FROM $1 GROUP BY ALL) USING (stratum)
  LEFT JOIN holders USING (stratum, item, sessions)
)
SELECT grp.stratum, grp.item, * EXCLUDE (grp) FROM (@mann_whitney(cohorts))
