WITH listed AS (
  SELECT treatment AS stratum, sessions, @folded_items(conditions) AS items
  FROM (@collapse_episodes)
  QUALIFY count(*) OVER (PARTITION BY treatment) > 10
)
SELECT stratum AS treatment, * EXCLUDE (stratum) FROM (@item_effects(listed))
