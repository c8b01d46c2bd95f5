WITH measures AS (
  SELECT event_type AS grp, value FROM events WHERE event_type IS NOT NULL AND isfinite(value)
)
SELECT grp AS event_type, * EXCLUDE (grp) FROM (@boxes(measures))
