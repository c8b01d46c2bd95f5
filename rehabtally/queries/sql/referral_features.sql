WITH training AS (@model_input), arrivals AS (@referral_inputs)
SELECT id AS referral_id, * EXCLUDE (id) FROM (@encoded(arrivals))
