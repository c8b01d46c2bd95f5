SELECT column_name, unnest(profile)
FROM (
  SELECT {
    'data_type': replace(lower(typeof(any_value(COLUMNS(*)))), 'varchar', 'string'),
    'n_rows': count(*),
    'n_filled': count(COLUMNS(*)),
    'n_distinct': count(DISTINCT COLUMNS(*))
  } AS "\0"
  FROM $1
)
UNPIVOT (profile FOR column_name IN (COLUMNS(*)))
