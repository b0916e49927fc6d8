"""Data quality checks to run before building tables and training models, plus lap time cleaning."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.features import constructor_form, constructor_tables, lap_pace
from pitwall.features.constructor_tables import TARGET
from pitwall.features.facts import ENTRY_KEY, TEAM_ENTRY_KEY
from pitwall.operators import metrics, profiling
from pitwall.plans.teams.tables import load_or_build_clean_table
from pitwall.session import run_concurrently
from pitwall.sources.archive import Archive, table_path
from pitwall.sources.schemas import CSV_TABLES
from pitwall.sources.undeclared_csv import DEFAULT_NULL_VALUES, find_non_numeric_values

__all__ = [
    "constructor_incomplete_rows",
    "join_coverage_audit",
    "label_leakage_audit",
    "lap_time_median_fill_approx",
    "stray_value_report",
    "table_health_report",
]

# Maps each classifier training table to the function that builds it from the cleaned table.
LABELLED_TABLES = {
    "constructor_model_table": constructor_form.model_table,
    "constructor_season_table": constructor_tables.season_table,
}
LEAKAGE_AUC_THRESHOLD = 0.99

KEYLESS_TABLES = ("lap_times", "pit_stops", "race_weather")

# The tables that results are joined to, by join key.
FOREIGN_KEYS = {
    ("race_id",): ("races",),
    ("driver_id",): ("drivers",),
    ("constructor_id",): ("constructors",),
    TEAM_ENTRY_KEY: ("constructor_standings",),
    ENTRY_KEY: (
        "results",
        "qualifying",
        "lap_times",
        "pit_stops",
        "sprint_results",
        "driver_standings",
    ),
}


def table_health_report(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Report nulls, duplicates, infinities and constant columns in the cleaned table and keyless source tables."""
    archive = Archive(spark, data_dir)
    tables = {name: archive[name] for name in KEYLESS_TABLES}
    # result_id is not a model feature, so rows that differ only in that column count as duplicates.
    tables["constructor_clean_table"] = load_or_build_clean_table(
        archive, tables_dir
    ).drop("result_id")
    return profiling.union_with_label(
        {name: profiling.health(df) for name, df in tables.items()}, "table_name"
    )


def constructor_incomplete_rows(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Return the rows of the cleaned constructor table that still contain nulls."""
    return profiling.rows_with_nulls(
        load_or_build_clean_table(Archive(spark, data_dir), tables_dir)
    )


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched rows and fan-out for each join from the results table."""
    archive = Archive(spark, data_dir)
    audits = (
        profiling.join_coverage(
            archive["results"], {name: archive[name] for name in table_names}, join_key
        )
        for join_key, table_names in FOREIGN_KEYS.items()
    )
    return reduce(DataFrame.unionByName, audits).withColumnRenamed(
        "unmatched_rows", "unmatched_results"
    )


def label_leakage_audit(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    threshold: float = LEAKAGE_AUC_THRESHOLD,
) -> DataFrame:
    """Check the numeric features of the race-win and season tables for label leakage.

    A feature is flagged ``is_suspect`` if its univariate ROC AUC, or 1 - AUC, is at least ``threshold``.
    """
    clean_df = load_or_build_clean_table(Archive(spark, data_dir), tables_dir)

    def compute_feature_auc(name: str) -> DataFrame:
        table = LABELLED_TABLES[name](clean_df)
        numeric_columns = profiling.columns_of_type(
            table.drop(TARGET), "int", "bigint", "double"
        )
        return metrics.roc_auc_by_feature(
            table,
            [column for column in numeric_columns if not column.endswith("_id")],
            TARGET,
        )

    auc_df = profiling.union_with_label(
        dict(
            zip(
                LABELLED_TABLES,
                run_concurrently(spark, compute_feature_auc, LABELLED_TABLES),
            )
        ),
        "table_name",
    )
    symmetric_auc = F.greatest("roc_auc", 1 - F.col("roc_auc"))
    return auc_df.withColumn(
        "is_suspect", F.coalesce(symmetric_auc >= threshold, F.lit(False))
    )


def stray_value_report(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = CSV_TABLES,
    missing: Sequence[str] = DEFAULT_NULL_VALUES,
) -> DataFrame:
    """Report non-numeric values in mostly numeric string columns, as candidates to clean or add to ``missing``.

    ``tables`` can name any table in ``data_dir``, including those saved by ``profile_csv``.
    """

    def scan_table(name: str) -> DataFrame:
        return find_non_numeric_values(
            spark.read.parquet(table_path(data_dir, name)), missing
        )

    return profiling.union_with_label(
        dict(zip(tables, run_concurrently(spark, scan_table, tables))), "table_name"
    )


def lap_time_median_fill_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all laps, imputing missing times with an approximate median and capping implausible ones."""
    return lap_pace.clean_lap_times(Archive(spark, data_dir)["lap_times"])
