-- The weighted mean of the normal densities at x with centre sessions and deviation h.
sum(weight * exp(-(((x - sessions) / h) ** 2) / 2) / (h * sqrt(2 * pi()))) / sum(weight)
