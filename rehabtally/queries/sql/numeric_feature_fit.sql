WITH training AS (@model_input)
SELECT * REPLACE (coalesce(n_missing, 0) AS n_missing)
FROM (SELECT unnest(['age', 'condition_count', 'minutes']) AS feature)
LEFT JOIN (@scalings_of(training)) USING (feature)
