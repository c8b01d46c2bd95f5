WITH delivered_once AS (SELECT DISTINCT * FROM visit_feed)
@cleaned_records(delivered_once)
