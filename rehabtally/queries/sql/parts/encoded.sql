-- The encoding of each id of the table $1, fitted on the table training.
WITH vocabulary AS (@vocabulary_of(training)), numbers AS (
  SELECT id, feature, (coalesce(value, median) - mean) / scale AS z
  FROM (SELECT id, @numeric_inputs FROM $1)
  LEFT JOIN (@scalings_of(training)) USING (feature)
), slots AS (
  SELECT id, given.feature, known.slot
  FROM (SELECT id, @categorical_inputs FROM $1) AS given
  LEFT JOIN vocabulary AS usual ON usual.feature = given.feature AND usual.is_fill
  LEFT JOIN vocabulary AS known
    ON known.feature = given.feature AND known.category = coalesce(given.category, usual.category)
)
SELECT
  id,
  max(z) FILTER (feature = 'age') AS age_z,
  max(z) FILTER (feature = 'condition_count') AS condition_count_z,
  max(z) FILTER (feature = 'minutes') AS minutes_z,
  max(slot) FILTER (feature = 'treatment_label') AS treatment_slot,
  max(slot) FILTER (feature = 'diagnoses') AS diagnoses_slot,
  max(slot) FILTER (feature = 'sites') AS sites_slot,
  max(slot) FILTER (feature = 'department') AS department_slot,
  max(slot) FILTER (feature = 'allergies') AS allergies_slot,
  max(slot) FILTER (feature = 'conditions') AS conditions_slot
FROM (FROM numbers UNION ALL BY NAME FROM slots)
GROUP BY id
