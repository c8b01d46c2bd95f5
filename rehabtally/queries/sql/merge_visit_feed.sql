SELECT row_id, message_id, * EXCLUDE (row_id, message_id, entered_at, sent_at, voided)
FROM (
  FROM (FROM visits UNION ALL BY NAME FROM visit_feed)
  QUALIFY row_number() OVER (
    PARTITION BY row_id ORDER BY entered_at DESC NULLS LAST, message_id DESC NULLS LAST
  ) = 1
)
WHERE voided IS NOT true
