-- The two-sided p of the correlation $1 among n pairs, by the series of the beta function.
CASE
  WHEN $1 IS NULL OR n < 3 THEN NULL
  WHEN $1 = 0 THEN 1.0
  WHEN abs($1) >= 1 THEN 0.0
  WHEN (n + 4) * $1 ** 2 < 4 THEN 1 - list_sum(list_transform(range(500), lambda i: exp(
    (0.5 + i) * ln($1 ** 2) + (n / 2 - 1) * ln(1 - $1 ** 2)
    + lgamma(n / 2 - 0.5 + i) - lgamma(1.5 + i) - lgamma(n / 2 - 1))))
  ELSE list_sum(list_transform(range((40 / $1 ** 2)::BIGINT), lambda i: exp(
    (n / 2 - 1 + i) * ln(1 - $1 ** 2) + ln(abs($1))
    + lgamma(n / 2 - 0.5 + i) - lgamma(n / 2 + i) - lgamma(0.5))))
END
