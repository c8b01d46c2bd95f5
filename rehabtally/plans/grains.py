"""The three grains that every analysis is defined on.

* A **record** is one application of a treatment, as entered. Records may be duplicated or conflict.
* An **episode** is one patient, treatment and planned length. Exploratory analyses use episodes.
* A **course** is one patient and treatment, with planned length averaged. Models train on courses.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from rehabtally.functions.lists import count_items
from rehabtally.functions.text import (
    extract_first_number,
    normalize_text,
    remove_words,
    normalize_digits,
)
from rehabtally.operators.collapse import collapse
from rehabtally.operators.grouping import PartitionedGroups, repartition_and_materialize
from rehabtally.operators.reshape import get_existing_columns
from rehabtally.operators.transliterate import transliterate
from rehabtally.schema import COURSE_KEY, EPISODE_KEY, MEASURES, TEXT_ATTRIBUTES

# The normalized words for "left" and "right". Established treatment names omit only "left".
LEFT_SIDE = ("sol",)
BOTH_SIDES = ("sol", "sag")


def clean_records(
    records: DataFrame, side_words: Sequence[str] = LEFT_SIDE
) -> DataFrame:
    """Normalize the treatment name, and add sessions, minutes and condition_count.

    Stateless, so it also works on streaming DataFrames. Referrals have no sessions_text and get no
    sessions column.
    """
    duration_columns = get_existing_columns(records, ("sessions_text", "minutes_text"))
    numeric_columns = {
        name.removesuffix("_text"): extract_first_number(col(name))
        for name in duration_columns
    }
    numeric_columns["condition_count"] = count_items(col("conditions"))
    return with_clean_treatment(records, side_words).withColumns(numeric_columns)


def with_clean_treatment(
    df: DataFrame, side_words: Sequence[str] = LEFT_SIDE
) -> DataFrame:
    """Normalize the treatment name and remove ``side_words``. An empty name is still valid."""
    # Making it explicit that only null input yields null lets Spark skip cleaning for null checks.
    cleaned_name = coalesce(remove_words(col("_folded"), side_words), lit(""))
    return (
        df.withColumn("_folded", normalize_text(col("treatment")))
        .withColumn("treatment", when(col("treatment").isNotNull(), cleaned_name))
        .drop("_folded")
    )


def repartition_by_course(cleaned_df: DataFrame) -> PartitionedGroups:
    """Repartition by course key so episode and course steps can share one shuffle via ``dealt``."""
    return repartition_and_materialize(cleaned_df, COURSE_KEY)


def to_episodes(
    cleaned_df: DataFrame,
    texts: Sequence[str] = TEXT_ATTRIBUTES,
    dealt: PartitionedGroups | None = None,
) -> DataFrame:
    """Aggregate cleaned records into episodes.

    Spark prunes unused means but not unused text columns, so list only those needed in ``texts``.
    Any other column may also be listed, and is aggregated according to its type.
    """
    return _aggregate_records(cleaned_df, EPISODE_KEY, texts, dealt)


def to_courses(
    cleaned_df: DataFrame,
    texts: Sequence[str] = TEXT_ATTRIBUTES,
    dealt: PartitionedGroups | None = None,
) -> DataFrame:
    """Aggregate cleaned records into courses, with the selected text columns."""
    return _aggregate_records(cleaned_df, COURSE_KEY, texts, dealt)


def to_romanized_episodes(records: DataFrame) -> DataFrame:
    """Aggregate raw records in any script into episodes, adding usual_spelling and n_records.

    Treatments are grouped by their romanized name, and durations may use any script's digits.
    """
    romanized_df = transliterate(
        records.withColumn("usual_spelling", col("treatment")), ["treatment"]
    )
    durations = {
        name: extract_first_number(normalize_digits(col(f"{name}_text")))
        for name in ("sessions", "minutes")
    }
    columns = [*EPISODE_KEY, "usual_spelling", "n_records", *MEASURES, *TEXT_ATTRIBUTES]
    cleaned_df = clean_records(romanized_df).withColumns(durations)
    episodes = collapse(
        cleaned_df.select(get_existing_columns(cleaned_df, columns)),
        EPISODE_KEY,
        "n_records",
    )
    return episodes.select(columns)


def _aggregate_records(
    cleaned_df: DataFrame,
    keys: Sequence[str],
    texts: Sequence[str],
    dealt: PartitionedGroups | None,
) -> DataFrame:
    projected_df = cleaned_df.select(
        get_existing_columns(cleaned_df, (*EPISODE_KEY, *MEASURES, *texts))
    )
    return collapse(projected_df, keys, dealt=dealt)
