WITH tested AS (
  SELECT count(*) AS n, @pearson AS r
  FROM (SELECT minutes AS x, sessions AS y FROM (@collapse_episodes) WHERE minutes IS NOT NULL)
)
SELECT n, r, if(n = 2 AND r IS NOT NULL, 1, @flushed(tail_p)) AS p
FROM (SELECT *, @student_p(r) AS tail_p FROM tested)
