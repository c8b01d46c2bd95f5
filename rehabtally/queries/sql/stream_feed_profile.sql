WITH cells AS (
  SELECT
    message_id,
    sessions,
    unnest(['age', 'sessions', 'minutes', 'condition_count']) AS column_name,
    unnest([age, sessions, minutes, condition_count]::DOUBLE[]) AS value
  FROM (SELECT 1)
  LEFT JOIN (@cleaned_messages) ON voided IS NOT true
), summaries AS (
  SELECT column_name, count(message_id) - count(value) AS n_missing, @summary_columns
  FROM cells
  GROUP BY column_name
), correlations AS (
  SELECT column_name, @pearson AS r_sessions
  FROM (SELECT column_name, value AS x, sessions AS y FROM cells)
  WHERE x IS NOT NULL AND y IS NOT NULL
  GROUP BY column_name
)
SELECT column_name, n, * EXCLUDE (column_name, n)
FROM summaries
LEFT JOIN correlations USING (column_name)
