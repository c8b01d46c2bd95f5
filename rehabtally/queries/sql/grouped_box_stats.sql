WITH lengths AS (
  SELECT {'factor': factor, 'level': level} AS grp, sessions AS value
  FROM (
    SELECT sessions, age_group, sex, coalesce(department, 'Bilinmiyor') AS department, blood_type
    FROM (@collapse_episodes)
    LEFT JOIN (@age_groups) ON age > above AND age <= up_to
  )
  UNPIVOT (level FOR factor IN (age_group, sex, department, blood_type))
)
SELECT grp.factor, grp.level, * EXCLUDE (grp) FROM (@boxes(lengths))
