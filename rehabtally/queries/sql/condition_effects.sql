WITH listed AS (
  SELECT 0 AS stratum, sessions, @written_items(conditions) AS items FROM (@collapse_episodes)
)
SELECT * EXCLUDE (stratum) FROM (@item_effects(listed))
