SELECT
  *,
  count(*) AS n,
  rank() OVER (PARTITION BY grain, column_name ORDER BY count(*) DESC) AS frequency_rank
FROM (
  SELECT
    'episodes' AS grain,
    unnest(['treatment', 'blood_type']) AS column_name,
    unnest([treatment, blood_type]) AS value
  FROM (@collapse_episodes)
  UNION ALL
  SELECT 'courses', unnest(['treatment', 'diagnoses']), unnest([treatment, diagnoses])
  FROM (@collapse_courses)
)
WHERE value IS NOT NULL
GROUP BY grain, column_name, value
