WITH cells AS (
  SELECT
    'raw' AS grain,
    unnest(['patient_id', 'age']) AS column_name,
    unnest([patient_id, age]::DOUBLE[]) AS value
  FROM (SELECT 1) LEFT JOIN visits ON true
  UNION ALL
  SELECT
    'episodes',
    unnest(['patient_id', 'sessions', 'age', 'minutes', 'condition_count']),
    unnest([patient_id, sessions, age, minutes, condition_count]::DOUBLE[])
  FROM (SELECT 1) LEFT JOIN (@collapse_episodes) ON true
)
SELECT grain, column_name, @summary_columns FROM cells GROUP BY ALL
