WITH measures AS (SELECT 0 AS factor, event_type AS level, value FROM events WHERE isfinite(value))
@single_test(measures)
