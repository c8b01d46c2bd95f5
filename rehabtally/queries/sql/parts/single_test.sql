SELECT
  coalesce(max(n), 0) AS n,
  coalesce(max(k), 0) AS k,
  max(COLUMNS(['h', 'p', 'epsilon_squared']))
FROM (@kruskal_wallis($1))
