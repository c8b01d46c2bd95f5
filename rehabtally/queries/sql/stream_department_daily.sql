SELECT
  make_timestamp(epoch_us(entered_at))::DATE AS "day",
  coalesce(department, 'Bilinmiyor') AS department,
  count(*) AS n_messages,
  count(*) FILTER (sessions = 15) AS n_standard,
  count(*) FILTER (epoch_us(sent_at) - epoch_us(entered_at) > 86400000000) AS n_late,
  avg(sessions) AS mean_sessions
FROM (@cleaned_messages)
WHERE voided IS NOT true AND entered_at IS NOT NULL
GROUP BY 1, 2
