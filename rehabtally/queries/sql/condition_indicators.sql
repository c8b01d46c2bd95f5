WITH listed AS (
  SELECT patient_id, treatment, sessions, @written_items(conditions) AS item_names
  FROM (@collapse_episodes)
), members AS (
  SELECT DISTINCT item_names, unnest(item_names) AS item FROM listed
), encoded AS (
  SELECT item_names, list(slot ORDER BY slot) AS slots
  FROM (SELECT item_names, dense_rank() OVER (ORDER BY item) - 1 AS slot FROM members)
  GROUP BY item_names
)
SELECT listed.*, coalesce(slots, []) AS slots, (SELECT count(DISTINCT item) FROM members) AS width
FROM listed
LEFT JOIN encoded USING (item_names)
