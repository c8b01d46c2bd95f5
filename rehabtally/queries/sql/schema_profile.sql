WITH
  records AS (SELECT * EXCLUDE (row_id) FROM visits),
  episodes AS (@collapse_episodes),
  courses AS (@collapse_courses)
SELECT 'raw' AS grain, * FROM (@profile_of(records))
UNION ALL SELECT 'episodes', * FROM (@profile_of(episodes))
UNION ALL SELECT 'courses', * FROM (@profile_of(courses))
