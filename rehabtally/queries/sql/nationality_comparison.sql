SELECT
  treatment,
  count(sessions) FILTER (origin = 'Türk') AS n_domestic,
  count(sessions) FILTER (origin = 'Yabancı') AS n_foreign,
  avg(sessions) FILTER (origin = 'Türk') AS mean_domestic,
  avg(sessions) FILTER (origin = 'Yabancı') AS mean_foreign
FROM (SELECT *, @nationality_group AS origin FROM (@clean_visits))
WHERE treatment IS NOT NULL
GROUP BY treatment
HAVING n_domestic > 0 AND n_foreign > 0
