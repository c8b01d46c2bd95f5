SELECT * REPLACE (
  @fold(diagnoses_label) AS diagnoses,
  @fold(sites) AS sites,
  @fold(department) AS department
)
FROM (@labelled_courses)
