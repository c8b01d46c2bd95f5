SELECT
  * EXCLUDE (critical),
  coalesce(p <= max(p) FILTER (p <= critical) OVER (), false) AS is_discovery
FROM (
  SELECT *, 0.05 * row_number() OVER (ORDER BY p NULLS LAST) / count(p) OVER () AS critical
  FROM (@condition_effects)
)
