WITH counts AS (
  SELECT coalesce(@fold(department), 'bilinmiyor') AS name, sessions, count(*) AS weight
  FROM (@collapse_episodes)
  GROUP BY ALL
), names AS (
  SELECT name FROM counts GROUP BY name HAVING sum(weight) > 5
), cohorts AS (
  SELECT
    [a.name, b.name] AS grp,
    sessions AS value,
    sum(if(counts.name = b.name, weight, 0)) AS rows_with,
    sum(if(counts.name = a.name, weight, 0)) AS rows_without
  FROM names AS a
  JOIN names AS b ON a.name < b.name
  JOIN counts ON counts.name IN (a.name, b.name)
  GROUP BY ALL
)
SELECT
  grp[1] AS department_a,
  grp[2] AS department_b,
  n_without AS n_a,
  n_with AS n_b,
  mean_without AS mean_a,
  mean_with AS mean_b,
  u, p, cohens_d, significant
FROM (@mann_whitney(cohorts))
