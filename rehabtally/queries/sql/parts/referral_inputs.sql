SELECT
  referral_id AS id,
  age,
  condition_count,
  minutes,
  treatment AS treatment_label,
  @fold(diagnoses) AS diagnoses,
  @fold(sites) AS sites,
  @fold(department) AS department,
  coalesce(@fold(allergies), 'bilinmiyor') AS allergies,
  coalesce(@fold(conditions), 'bilinmiyor') AS conditions
FROM (@cleaned(referrals))
