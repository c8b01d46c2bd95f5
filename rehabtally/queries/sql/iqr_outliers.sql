WITH cells AS (@screened_values)
SELECT
  grp AS column_name,
  patient_id,
  treatment,
  sessions,
  value,
  q1 - 1.5 * (q3 - q1) AS lower_fence,
  q3 + 1.5 * (q3 - q1) AS upper_fence
FROM cells
JOIN (@boxes(cells)) USING (grp)
WHERE value NOT BETWEEN lower_fence - 1e-9 AND upper_fence + 1e-9
