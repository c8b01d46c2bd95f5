WITH RECURSIVE trimmed AS (
  SELECT treatment, count(*) AS n_episodes, 0 AS rounds, list(sessions) AS kept
  FROM (@collapse_episodes)
  GROUP BY treatment
  HAVING count(*) > 10
  UNION ALL
  SELECT treatment, n_episodes, rounds + 1, survivors
  FROM (
    SELECT *, list_filter(kept, lambda value: abs(value - centre) <= 3 * spread + 1e-9) AS survivors
    FROM (SELECT *, list_avg(kept) AS centre, list_stddev_samp(kept) AS spread FROM trimmed)
  )
  WHERE len(survivors) < len(kept)
)
SELECT
  treatment,
  n_episodes,
  len(kept) AS n_kept,
  rounds,
  list_avg(kept) AS mean_sessions,
  list_stddev_samp(kept) AS std_sessions,
  list_min(kept) AS min_sessions,
  list_max(kept) AS max_sessions
FROM trimmed
QUALIFY rounds = max(rounds) OVER (PARTITION BY treatment)
