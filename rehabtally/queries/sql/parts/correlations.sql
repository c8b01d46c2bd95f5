-- n, r and rho for each grp of the table $1(grp, x, y).
SELECT grp, count(x) AS n, @pearson AS r, if(r IS NULL, NULL, corr(x_rank, y_rank)) AS rho
FROM (SELECT DISTINCT grp FROM $1)
LEFT JOIN (
  SELECT
    *,
    rank() OVER (PARTITION BY grp ORDER BY x) + count(*) OVER (PARTITION BY grp, x) / 2 AS x_rank,
    rank() OVER (PARTITION BY grp ORDER BY y) + count(*) OVER (PARTITION BY grp, y) / 2 AS y_rank
  FROM $1
  WHERE x IS NOT NULL AND y IS NOT NULL
) USING (grp)
GROUP BY grp
