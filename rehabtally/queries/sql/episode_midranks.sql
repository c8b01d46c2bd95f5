SELECT
  patient_id,
  treatment,
  sessions,
  minutes,
  rank() OVER (ORDER BY sessions) + (count(*) OVER (PARTITION BY sessions) - 1) / 2
    AS sessions_rank,
  if(minutes IS NULL, NULL,
     rank() OVER (ORDER BY minutes NULLS LAST) + (count(*) OVER (PARTITION BY minutes) - 1) / 2)
    AS minutes_rank
FROM (@collapse_episodes)
