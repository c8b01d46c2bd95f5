"""Mean session counts by patient group, department and body site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
    try_divide,
    when,
)

from rehabtally.functions.categories import bin_right_closed, recode
from rehabtally.functions.lists import split_items
from rehabtally.functions.text import strip
from rehabtally.operators.additive import fit_additive_effects
from rehabtally.operators.ranking import with_competition_rank
from rehabtally.operators.reshape import fill_missing_keys, drop_nulls
from rehabtally.schema import OTHER, UNKNOWN

# Bin edges and labels for the age groups. Bins are right-closed: (lower, upper].
AGE_EDGES = (0, 18, 30, 50, 60, 70, 120)
AGE_GROUPS = (
    "Çocuk (0-18)",
    "Genç (19-30)",
    "Orta yaş (30-50)",
    "50-60",
    "60-70",
    "70+",
)

# Group labels ("Turkish" and "foreign") and the nationalities mapped to each.
DOMESTIC, FOREIGN = "Türk", "Yabancı"
NATIONALITY_GROUPS = {
    DOMESTIC: ("Türkiye",),
    FOREIGN: ("Tokelau", "Azerbaycan", "Libya", "Arnavutluk"),
}


def with_age_group(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "age_group", bin_right_closed(col("age"), AGE_EDGES, AGE_GROUPS)
    )


def with_nationality_group(df: DataFrame) -> DataFrame:
    group = recode(col("nationality"), NATIONALITY_GROUPS, otherwise=OTHER)
    return df.withColumn("nationality_group", group)


def compute_mean_sessions_by(episodes: DataFrame, group_col: str) -> DataFrame:
    """Compute the episode count and mean session count for each value of ``group_col``."""
    return episodes.groupBy(group_col).agg(
        count("*").alias("n_episodes"), avg("sessions").alias("mean_sessions")
    )


def compute_department_mean_sessions(episodes: DataFrame) -> DataFrame:
    """Compute the mean session count per department, grouping null departments as unknown."""
    return compute_mean_sessions_by(
        episodes.fillna(UNKNOWN, "department"), "department"
    )


def compute_age_group_mean_sessions(episodes: DataFrame) -> DataFrame:
    """Compute the mean session count for each of the six age groups, including empty groups."""
    means = compute_mean_sessions_by(with_age_group(episodes), "age_group")
    position = array_position(lit(list(AGE_GROUPS)), col("age_group")).cast("int")
    groups = fill_missing_keys(means, "age_group", AGE_GROUPS, zeros=["n_episodes"])
    return groups.select(position.alias("position"), "*")


def summarize_nationality_groups(cleaned: DataFrame) -> DataFrame:
    """Return the record count, mean session count and distinct spellings per nationality group."""
    nationality_totals = cleaned.groupBy("nationality").agg(
        count("*").alias("n_records"),
        F.sum("sessions").alias("sessions"),
        count("sessions").alias("n_planned"),
    )
    return (
        with_nationality_group(nationality_totals)
        .groupBy("nationality_group")
        .agg(
            F.sum("n_records").alias("n_records"),
            try_divide(F.sum("sessions"), F.sum("n_planned")).alias("mean_sessions"),
            sort_array(collect_list("nationality")).alias("nationalities"),
        )
    )


def compare_nationality_groups(cleaned: DataFrame) -> DataFrame:
    """Compare domestic and foreign mean session counts for treatments given to both groups.

    Means are computed over records, not episodes, so duplicate records affect the result.
    """
    nationalities = (*NATIONALITY_GROUPS[DOMESTIC], *NATIONALITY_GROUPS[FOREIGN])
    matching_records = cleaned.filter(col("nationality").isin(*nationalities))
    valid_records = with_nationality_group(
        drop_nulls(matching_records, ["treatment", "sessions"])
    )
    domestic_sessions, foreign_sessions = (
        when(col("nationality_group") == label, col("sessions"))
        for label in (DOMESTIC, FOREIGN)
    )
    return (
        valid_records.groupBy("treatment")
        .agg(
            count(domestic_sessions).alias("n_domestic"),
            count(foreign_sessions).alias("n_foreign"),
            avg(domestic_sessions).alias("mean_domestic"),
            avg(foreign_sessions).alias("mean_foreign"),
        )
        .filter((col("n_domestic") > 0) & (col("n_foreign") > 0))
    )


def summarize_sites(episodes: DataFrame) -> DataFrame:
    """Rank body sites by ascending mean session count. Site lists are not deduplicated."""
    exploded = episodes.select(
        "sessions", explode(split_items(col("sites"), UNKNOWN)).alias("piece")
    )
    means = compute_mean_sessions_by(
        exploded.withColumn("site", strip(col("piece"))), "site"
    )
    site_stats = means.withColumnRenamed("n_episodes", "n")
    return with_competition_rank(site_stats, col("mean_sessions"), "mean_rank")


def fit_department_effects(episodes: DataFrame) -> DataFrame:
    """Estimate each department's effect on session count, controlling for treatment mix."""
    effects = fit_additive_effects(
        episodes.fillna(UNKNOWN, "department"), "sessions", "treatment", "department"
    )
    return effects.withColumnsRenamed({"n": "n_episodes", "mean": "mean_sessions"})
