WITH factors AS (
  SELECT factor, coalesce(level, 'Bilinmiyor') AS level, sessions AS value
  FROM (
    FROM (SELECT 1)
    LEFT JOIN (@collapse_episodes) ON true
    LEFT JOIN (@age_groups) ON age > above AND age <= up_to
  )
  UNPIVOT INCLUDE NULLS (level FOR factor IN (
    sex, blood_type, nationality, age_group, department, treatment, diagnoses, sites, allergies,
    conditions
  ))
), lengths AS (FROM factors WHERE value IS NOT NULL)
SELECT
  * REPLACE (coalesce(n, 0) AS n, coalesce(k, 0) AS k),
  coalesce(p < 0.05, false) AS significant
FROM (SELECT DISTINCT factor FROM factors)
LEFT JOIN (@kruskal_wallis(lengths)) USING (factor)
