SELECT
  treatment_label,
  count(*) AS n_courses,
  coalesce(@usual(diagnoses), 'Bilinmiyor') AS diagnoses,
  coalesce(@usual(sites), 'Bilinmiyor') AS sites,
  coalesce(@usual(department), 'Bilinmiyor') AS department
FROM (@folded_courses)
GROUP BY treatment_label
