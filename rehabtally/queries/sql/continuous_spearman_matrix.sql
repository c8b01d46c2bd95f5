WITH pairs AS (
  SELECT
    pair[1] AS grp,
    if(isfinite(pair[2]), pair[2], NULL) AS x,
    if(isfinite(pair[3]), pair[3], NULL) AS y
  FROM (
    SELECT unnest([
      (['l_discount', 'l_extendedprice'], l_discount, l_extendedprice),
      (['l_discount', 'l_quantity'], l_discount, l_quantity),
      (['l_discount', 'l_tax'], l_discount, l_tax),
      (['l_extendedprice', 'l_quantity'], l_extendedprice, l_quantity),
      (['l_extendedprice', 'l_tax'], l_extendedprice, l_tax),
      (['l_quantity', 'l_tax'], l_quantity, l_tax)
    ]) AS pair
    FROM (SELECT 1) LEFT JOIN lineitem ON true
  )
)
SELECT grp[1] AS column_a, grp[2] AS column_b, n, r, rho FROM (@correlations(pairs))
