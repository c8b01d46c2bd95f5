SELECT
  feature,
  count(*) - count(value) AS n_missing,
  max(middle) AS median,
  avg(filled) AS mean,
  if(min(filled) = max(filled), 1, stddev_pop(filled)) AS scale
FROM (
  SELECT *, median(value) OVER (PARTITION BY feature) AS middle, coalesce(value, middle) AS filled
  FROM (SELECT @numeric_inputs FROM $1)
)
GROUP BY feature
