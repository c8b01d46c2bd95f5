SELECT
  @nationality_group AS nationality_group,
  count(*) AS n_records,
  avg(sessions) AS mean_sessions,
  list_sort(list_distinct(list(nationality))) AS nationalities
FROM (@clean_visits)
GROUP BY 1
