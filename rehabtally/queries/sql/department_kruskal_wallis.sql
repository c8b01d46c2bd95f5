WITH lengths AS (
  SELECT 0 AS factor, coalesce(department, 'Bilinmiyor') AS level, sessions AS value
  FROM (@collapse_episodes)
)
@single_test(lengths)
