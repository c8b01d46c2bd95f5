WITH listed AS (
  SELECT
    0 AS stratum,
    sessions,
    flatten([[[a, b] FOR b IN singles IF a < b] FOR a IN singles]) AS items
  FROM (SELECT sessions, @folded_items(conditions) AS singles FROM (@collapse_episodes))
)
SELECT item[1] AS item_a, item[2] AS item_b, * EXCLUDE (stratum, item) FROM (@item_effects(listed))
