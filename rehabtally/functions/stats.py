"""Statistical expressions. An undefined statistic is null, never NaN or an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    signum,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    try_reflect,
    when,
)

# Treat values this close to a threshold as equal, so floating-point error cannot flip a comparison.
TOLERANCE = 1e-9
SIGNIFICANCE_LEVEL = 0.05

_UNDERFLOW_THRESHOLD = 1e-300


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = value.cast("double")
    return when(F.abs(number) < math.inf, number)


def exceeds(value: Column, threshold: Column | float) -> Column:
    """Check whether the value exceeds the threshold by more than the floating-point tolerance."""
    return value - threshold > TOLERANCE


def flush_to_zero(value: Column) -> Column:
    """Return 0 for a probability or density too small to represent accurately as a double."""
    return when(value < _UNDERFLOW_THRESHOLD, 0.0).otherwise(value)


def is_significant(p_value: Column, alpha: float = SIGNIFICANCE_LEVEL) -> Column:
    """Check whether ``p_value`` is below ``alpha``. An undefined test yields false."""
    return coalesce(p_value < alpha, lit(False))


def sample_std(value: Column) -> Column:
    """Aggregate to the sample standard deviation, exactly 0 for two or more identical values."""
    return stddev_samp(value) * _varies(value).cast("double")


def pearson_r(x: Column, y: Column) -> Column:
    """Aggregate non-null pairs to Pearson's r, or null if either column is constant across them."""
    r = try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))
    is_defined = _varies(when(y.isNotNull(), x)) & _varies(when(x.isNotNull(), y))
    return when(is_defined, clip_correlation(r))


def clip_correlation(r: Column) -> Column:
    """Clip a correlation to [-1, 1] to correct for floating-point error."""
    return when(F.abs(r) > 1, signum(r)).otherwise(r)


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate value counts to the non-null mode, breaking ties by the smallest value."""
    candidate = struct((-count).alias("rarity"), value.alias("value"))
    return F.min(when(value.isNotNull(), candidate))["value"]


def chi_square_p(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value of the chi-square distribution."""
    return _call_commons_math("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)


def normal_p(z: Column) -> Column:
    """Return twice the upper-tail probability of the standard normal distribution, capped at 1."""
    return when(z <= 0, 1.0).otherwise(
        _call_commons_math("Erf", "erfc", z / math.sqrt(2))
    )


def correlation_p(r: Column, n: Column) -> Column:
    """Return the two-sided t-test p-value of a correlation, or null for fewer than three pairs."""
    unexplained = (1 - r) * (1 + r)
    return when(
        n > 2,
        _call_commons_math(
            "Beta", "regularizedBeta", unexplained, (n - 2) / 2, lit(0.5)
        ),
    )


def _varies(value: Column) -> Column:
    return F.min(value) < F.max(value)


def _call_commons_math(class_name: str, method: str, *args: Column) -> Column:
    """Call a special function from Commons Math, which ships with Spark, inside the JVM."""
    java_class = lit(f"org.apache.commons.math3.special.{class_name}")
    double_args = (arg.cast("double") for arg in args)
    return flush_to_zero(
        try_reflect(java_class, lit(method), *double_args).cast("double")
    )
