-- The test for each factor of the table $1(factor, level, value).
WITH ranked AS (
  SELECT
    *,
    count(*) OVER (PARTITION BY factor, value) AS ties,
    rank() OVER (PARTITION BY factor ORDER BY value) + (ties - 1) / 2 AS midrank
  FROM $1
), levels AS (
  SELECT factor, count(*) AS m, sum(midrank) AS rank_sum, sum(ties ** 2 - 1) AS tie_term
  FROM ranked
  GROUP BY factor, level
), tests AS (
  SELECT
    factor,
    sum(m)::BIGINT AS n,
    count(*) AS k,
    if(k > 1, (12 / (n * (n + 1)) * fsum(rank_sum ** 2 / m) - 3 * (n + 1))
              / nullif(1 - sum(tie_term) / (n ** 3 - n), 0), NULL) AS h
  FROM levels
  GROUP BY factor
), tails AS (
  SELECT *, @upper_gamma AS tail_p FROM (SELECT *, (k - 1) / 2 AS a, h / 2 AS x FROM tests)
)
SELECT factor, n, k, h, @flushed(tail_p) AS p, (h - (k - 1)) / (n - 1) AS epsilon_squared
FROM tails
