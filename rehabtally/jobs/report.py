"""Exploratory report on the drivers of treatment length: analysis tables and key findings."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from rehabtally.jobs.ingest import write_ingest_tables
from rehabtally.operators.reshape import union_with_label
from rehabtally.plans import (
    anomalies,
    associations,
    charts,
    conditions,
    groups,
    quality,
)
from rehabtally.plans.grains import (
    clean_records,
    repartition_by_course,
    to_courses,
    to_episodes,
)
from rehabtally.plans.uploads import with_row_id
from rehabtally.schema import VISIT_SCHEMA, require_columns
from rehabtally.session import run_in_parallel
from rehabtally.sources.tables import write_table
from rehabtally.sources.versions import new_version


def report_on_records(records: DataFrame, output_dir: str) -> DataFrame:
    """Publish the report for a record table and return its findings (section, item, value)."""
    require_columns(records, VISIT_SCHEMA)
    with new_version(records.sparkSession, output_dir) as version_dir:
        sections = _build_findings(
            _write_tables(records.select(*VISIT_SCHEMA.names), version_dir)
        )
        return write_table(
            union_with_label(sections, "section"), version_dir, "findings"
        )


def report_on_workbooks(workbooks: DataFrame, output_dir: str) -> DataFrame:
    """Ingest workbooks and publish the record, quarantine and report tables as one version."""
    with new_version(workbooks.sparkSession, output_dir) as version_dir:
        ingested = write_ingest_tables(workbooks, version_dir)
        sections = _build_findings(
            _write_tables(with_row_id(ingested.records), version_dir)
        )
        sections["files"] = _row_counts(
            accepted=ingested.accepted_files, rejected=ingested.quarantine
        )
        return write_table(
            union_with_label(sections, "section"), version_dir, "findings"
        )


def _write_tables(records: DataFrame, version_dir: str) -> dict[str, DataFrame]:
    """Materialize visits, episodes and courses once, then write analyses using column pruning."""
    tables: dict[str, DataFrame] = {}

    def write(name: str, builder: Callable[[], DataFrame]) -> None:
        tables[name] = write_table(builder(), version_dir, name)

    def write_all(**builders: Callable[[], DataFrame]) -> None:
        run_in_parallel(
            records.sparkSession, *(partial(write, *item) for item in builders.items())
        )

    write("clean_visits", lambda: clean_records(records))
    cleaned = tables["clean_visits"]
    repartitioned = repartition_by_course(cleaned)
    write_all(
        episodes=lambda: to_episodes(cleaned, dealt=repartitioned),
        courses=lambda: to_courses(cleaned, dealt=repartitioned),
        diagnosis_review_rows=lambda: quality.get_diagnosis_review_rows(
            cleaned, dealt=repartitioned
        ),
        visit_condition_items=lambda: conditions.explode_visit_conditions(cleaned),
        nationality_comparison=lambda: groups.compare_nationality_groups(cleaned),
    )
    episodes = tables["episodes"]
    courses = tables["courses"]
    grains = {"raw": records, "episodes": episodes}
    length_counts, _ = run_in_parallel(
        records.sparkSession,
        lambda: charts.count_episodes_by_length(episodes),
        lambda: write(
            "treatment_stats", lambda: anomalies.compute_treatment_stats(episodes)
        ),
    )
    baselines = tables["treatment_stats"]
    write_all(
        schema_profile=lambda: quality.profile_schemas({**grains, "courses": courses}),
        describe_numeric=lambda: quality.describe_numeric(grains),
        category_value_counts=lambda: quality.count_category_values(episodes, courses),
        condition_effects=lambda: conditions.compute_condition_effects(episodes),
        corr_matrix=lambda: associations.compute_corr_matrix(episodes),
        department_kruskal_wallis=lambda: associations.compute_department_kruskal_wallis(
            episodes
        ),
        minutes_sessions_pearson=lambda: associations.compute_minutes_sessions_pearson(
            episodes
        ),
        minutes_sessions_spearman=lambda: associations.compute_minutes_sessions_spearman(
            episodes
        ),
        outlier_rate=lambda: anomalies.compute_outlier_rate(episodes),
        treatment_anomalies=lambda: anomalies.find_treatment_anomalies(
            episodes, baselines
        ),
        box_stats=lambda: charts.compute_box_stats(length_counts),
        grouped_box_stats=lambda: charts.compute_grouped_box_stats(episodes),
        sessions_histogram=lambda: charts.compute_sessions_histogram(length_counts),
        sessions_kde_curve=lambda: charts.compute_sessions_kde_curve(length_counts),
        violin_density=lambda: charts.compute_violin_density(episodes),
        scatter_points=lambda: charts.compute_scatter_points(episodes),
        sessions_value_share=lambda: charts.compute_sessions_value_share(length_counts),
        site_summary=lambda: groups.summarize_sites(episodes),
        department_mean_sessions=lambda: groups.compute_department_mean_sessions(
            episodes
        ),
        age_group_mean_sessions=lambda: groups.compute_age_group_mean_sessions(
            episodes
        ),
        condition_count_mean_sessions=lambda: groups.compute_mean_sessions_by(
            episodes, "condition_count"
        ),
    )
    effects = tables["condition_effects"]
    write(
        "top_condition_effects", lambda: conditions.get_top_condition_effects(effects)
    )
    return tables


def _build_findings(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build each section's (item, value) rows from the materialized tables."""

    def select_items(table: str, item_col: str, value_col: str) -> DataFrame:
        return tables[table].select(
            col(item_col).alias("item"), col(value_col).alias("value")
        )

    def unpivot_items(table: str, *columns: str) -> DataFrame:
        return tables[table].unpivot([], list(columns), "item", "value")

    return {
        "rows": _row_counts(
            clean_visits=tables["clean_visits"],
            collapse_episodes=tables["episodes"],
            treatment_anomalies=tables["treatment_anomalies"],
        ),
        "outliers": select_items("outlier_rate", "column_name", "percent"),
        "department_test": unpivot_items(
            "department_kruskal_wallis", "h", "p", "epsilon_squared"
        ),
        "department": select_items(
            "department_mean_sessions", "department", "mean_sessions"
        ),
        "age_group": select_items(
            "age_group_mean_sessions", "age_group", "mean_sessions"
        ),
        "site": select_items("site_summary", "site", "mean_sessions"),
        "condition": select_items(
            "top_condition_effects", "item", "cohens_d"
        ).distinct(),
        "domestic": select_items(
            "nationality_comparison", "treatment", "mean_domestic"
        ),
        "foreign": select_items("nationality_comparison", "treatment", "mean_foreign"),
        "minutes": unpivot_items("minutes_sessions_pearson", "r").unionByName(
            unpivot_items("minutes_sessions_spearman", "rho")
        ),
    }


def _row_counts(**tables: DataFrame) -> DataFrame:
    row_count = count("*").cast("double").alias("value")
    return union_with_label(
        {name: df.agg(row_count) for name, df in tables.items()}, "item"
    )
