WITH listed AS (
  SELECT stratum, sessions, @folded_items(entries) AS items
  FROM (@collapse_episodes)
  UNPIVOT INCLUDE NULLS (entries FOR stratum IN (conditions, allergies, diagnoses, sites))
)
SELECT stratum AS list_name, * EXCLUDE (stratum) FROM (@item_effects(listed))
