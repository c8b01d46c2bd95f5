-- The regularized upper gamma function of the columns a and x, as a series or continued fraction.
CASE
  WHEN x <= 0 THEN 1.0
  WHEN x < a + 1 THEN 1 - list_sum(list_transform(
    range((100 + 10 * sqrt(a))::BIGINT), lambda i: exp((a + i) * ln(x) - x - lgamma(a + i + 1))))
  WHEN x >= a + 1 THEN exp(a * ln(x) - x - lgamma(a)) / (x + 1 - a - list_reduce(
    range((100 + 10 * sqrt(a))::BIGINT, 0, -1)::DOUBLE[],
    lambda tail, i: i * (i - a) / (x + 2 * i + 1 - a - tail),
    0::DOUBLE))
END
