-- Box plot numbers for each grp of the table $1(grp, value).
SELECT
  grp,
  n,
  q1,
  median,
  q3,
  least(q1, min(value) FILTER (value >= q1 - 1.5 * (q3 - q1) - 1e-9)) AS whisker_low,
  greatest(q3, max(value) FILTER (value <= q3 + 1.5 * (q3 - q1) + 1e-9)) AS whisker_high,
  count(*) FILTER (
    value NOT BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9
  ) AS n_outliers
FROM $1
JOIN (SELECT grp, @summary_columns FROM $1 GROUP BY grp) USING (grp)
GROUP BY grp, n, q1, median, q3
