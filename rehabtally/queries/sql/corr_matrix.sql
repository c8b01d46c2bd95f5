WITH names AS (
  SELECT unnest(['age', 'minutes', 'condition_count', 'sessions']) AS name
), cells AS (
  SELECT id, name, value
  FROM (SELECT row_number() OVER () AS id, * FROM (@collapse_episodes))
  UNPIVOT (value FOR name IN (age, minutes, condition_count, sessions))
), pairs AS (
  SELECT a.name AS column_a, b.name AS column_b, a.value AS x, b.value AS y
  FROM cells AS a
  JOIN cells AS b USING (id)
)
SELECT column_a, column_b, count(x) AS n, @pearson AS r
FROM (SELECT name AS column_a, unnest((SELECT list(name) FROM names)) AS column_b FROM names)
LEFT JOIN pairs USING (column_a, column_b)
GROUP BY column_a, column_b
