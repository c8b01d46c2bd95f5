SELECT
  "position",
  unnest(['without', 'with']) AS cohort,
  item,
  unnest([mean_without, mean_with]) AS mean_sessions,
  cohens_d
FROM (
  SELECT *, row_number() OVER (ORDER BY abs(cohens_d) DESC NULLS LAST, item)::INT AS "position"
  FROM (@condition_effects)
  WHERE significant
)
WHERE "position" <= 5
