SELECT
  treatment,
  count(*) AS n_records,
  count(DISTINCT spelling) AS n_spellings,
  @usual(spelling) AS usual_spelling,
  list_max(map_values(histogram(spelling)))::BIGINT AS n_usual
FROM (@clean_visits)
JOIN (SELECT row_id, treatment AS spelling FROM visits) USING (row_id)
WHERE treatment IS NOT NULL
GROUP BY treatment
