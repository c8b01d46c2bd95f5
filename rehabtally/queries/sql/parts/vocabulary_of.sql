SELECT
  feature,
  category,
  count(*) AS n,
  row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS slot,
  row_number() OVER (ORDER BY block, category) - 1 AS "position",
  row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) = 1 AS is_fill
FROM (SELECT @categorical_inputs FROM $1)
GROUP BY block, feature, category
