-- The comparison for each grp of the table $1(grp, value, rows_with, rows_without).
WITH counted AS (
  SELECT
    *,
    sum(rows_with) OVER (PARTITION BY grp ORDER BY value) - rows_with / 2 AS beaten,
    sum(rows_with * value) OVER whole / nullif(sum(rows_with) OVER whole, 0) AS mean_with,
    sum(rows_without * value) OVER whole / nullif(sum(rows_without) OVER whole, 0) AS mean_without
  FROM $1
  WINDOW whole AS (PARTITION BY grp)
), sums AS (
  SELECT
    grp,
    sum(rows_with)::BIGINT AS n_with,
    sum(rows_without)::BIGINT AS n_without,
    max(mean_with) AS mean_with,
    max(mean_without) AS mean_without,
    sum(rows_without * beaten) AS u,
    sum((rows_with + rows_without) ** 3 - (rows_with + rows_without)) AS tie_term,
    sum(rows_with * (value - mean_with) ** 2 + rows_without * (value - mean_without) ** 2)
      AS squares
  FROM counted
  GROUP BY grp
), scores AS (
  SELECT
    *,
    n_with + n_without AS n,
    n_with * n_without AS m,
    (abs(u - m / 2) - 0.5)
      / nullif(sqrt(m / 12 * (n + 1 - tie_term / nullif(n * (n - 1), 0))), 0) AS z,
    0.5::DOUBLE AS a,
    sign(z) * z * z / 2 AS x
  FROM sums
)
SELECT
  grp,
  n_with,
  n_without,
  mean_with,
  mean_without,
  u,
  @flushed(tail_p) AS p,
  if(least(n_with, n_without) > 1 AND squares > 0,
     (mean_with - mean_without) / sqrt(squares / (n - 2)), NULL) AS cohens_d,
  coalesce(tail_p < 0.05, false) AS significant
FROM (SELECT *, @upper_gamma AS tail_p FROM scores)
