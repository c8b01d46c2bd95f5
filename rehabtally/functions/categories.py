"""Column expressions for binning numbers and recoding strings into categories."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def bin_right_closed(
    value: Column, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the ``(low, high]`` bin containing the value, or null if out of range."""
    intervals = zip(pairwise(edges), labels, strict=True)
    return coalesce(
        *(
            when((value > low) & (value <= high), label)
            for (low, high), label in intervals
        )
    )


def recode(
    value: Column, categories: Mapping[str, Sequence[str]], otherwise: str
) -> Column:
    """Map a value to its first matching category. Unmatched values and nulls get ``otherwise``."""
    matches = (when(value.isin(*values), label) for label, values in categories.items())
    return coalesce(*matches, lit(otherwise))
