SELECT
  * EXCLUDE (minutes, condition_count),
  @first_number(sessions_text) AS sessions,
  minutes,
  condition_count
FROM (@cleaned($1))
