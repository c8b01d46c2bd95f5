WITH vocabulary AS (@category_vocabulary), cells AS (
  SELECT id, given.feature, known.slot, if(known.slot IS NULL, given.category, NULL) AS unseen
  FROM (
    SELECT id, @categorical_inputs FROM (SELECT 1) LEFT JOIN (@referral_inputs) ON true
  ) AS given
  LEFT JOIN vocabulary AS usual ON usual.feature = given.feature AND usual.is_fill
  LEFT JOIN vocabulary AS known
    ON known.feature = given.feature AND known.category = coalesce(given.category, usual.category)
)
SELECT
  feature,
  count(id) AS n_referrals,
  count(id) FILTER (slot IS NULL) AS n_unseen,
  count(DISTINCT unseen) AS n_unseen_values,
  @usual(unseen) AS top_unseen
FROM cells
GROUP BY feature
