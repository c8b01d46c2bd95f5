WITH RECURSIVE names AS (
  SELECT treatment, count(*) AS n, regexp_extract_all(treatment, '[0-9]+') AS digits,
         list_transform(range(length(treatment)),
                        lambda i: left(treatment, i) || substr(treatment, i + 2)) AS shortened
  FROM (@clean_visits)
  WHERE treatment IS NOT NULL
  GROUP BY treatment
),
pointers AS (
  SELECT a.treatment, first(b.treatment ORDER BY b.n DESC, b.treatment) AS target
  FROM names AS a JOIN names AS b ON a.digits = b.digits AND b.n > a.n
  WHERE list_contains(a.shortened, b.treatment) OR list_contains(b.shortened, a.treatment)
     OR list_bool_or(list_transform(list_zip(a.shortened, b.shortened), lambda s: s[1] = s[2]))
  GROUP BY a.treatment
),
walks AS (
  SELECT treatment, n, treatment AS suggested FROM names
  UNION ALL
  SELECT walks.treatment, n, target FROM walks JOIN pointers ON suggested = pointers.treatment
)
SELECT treatment, n AS n_records, suggested,
       (sum(n) OVER (PARTITION BY suggested))::BIGINT AS n_merged
FROM walks
WHERE suggested NOT IN (SELECT treatment FROM pointers)
