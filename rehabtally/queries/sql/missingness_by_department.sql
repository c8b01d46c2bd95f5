SELECT
  department,
  column_name,
  count(*) AS n_rows,
  count(*) - count(value) AS n_null,
  count(*) FILTER (regexp_full_match(value, '[\t-\r\x{85}\pZ]*')) AS n_blank,
  (n_null + n_blank) / n_rows AS missing_share
FROM (
  SELECT
    coalesce(@fold(department), 'bilinmiyor') AS department,
    COLUMNS(* EXCLUDE (row_id, department))::VARCHAR
  FROM visits
)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (department))))
GROUP BY department, column_name
