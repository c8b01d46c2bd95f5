WITH inputs AS (SELECT patient_id, treatment, @categorical_inputs FROM (@model_input)),
features AS (
  SELECT unnest(range(6)) AS block,
         unnest(['treatment_label', 'diagnoses', 'sites', 'department', 'allergies', 'conditions'])
           AS feature
),
observed AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b, a.category AS x, b.category AS y,
         count(*) AS o
  FROM inputs AS a JOIN inputs AS b USING (patient_id, treatment)
  WHERE a.block < b.block
  GROUP BY ALL
),
cells AS (
  SELECT *, sum(o) OVER (PARTITION BY feature_a, feature_b, x)
          * sum(o) OVER (PARTITION BY feature_a, feature_b, y)
          / sum(o) OVER (PARTITION BY feature_a, feature_b) AS e
  FROM observed
),
-- A combination that never occurs adds its expected count, and all expected counts sum to n.
tests AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b, coalesce(sum(o), 0)::BIGINT AS n,
         count(DISTINCT x) AS k_a, count(DISTINCT y) AS k_b,
         sum((o - e) ** 2 / e) + sum(o) - sum(e) AS chi2
  FROM features AS a
  JOIN features AS b ON a.block < b.block
  LEFT JOIN cells ON cells.feature_a = a.feature AND cells.feature_b = b.feature
  GROUP BY a.feature, b.feature
)
SELECT *, sqrt(greatest(0, chi2 * (n - 1) / n - (k_a - 1) * (k_b - 1))
               / nullif(least((k_a - 1) * (n - k_a), (k_b - 1) * (n - k_b)), 0)) AS cramers_v
FROM tests
