SELECT
  treatment,
  count(*) AS n_episodes,
  avg(sessions) AS mean_sessions,
  if(min(sessions) < max(sessions), stddev_samp(sessions), 0) AS std_sessions,
  avg(minutes) AS mean_minutes,
  avg(age) AS mean_age,
  avg(condition_count) AS mean_condition_count
FROM $1
GROUP BY treatment
HAVING count(*) > 10
