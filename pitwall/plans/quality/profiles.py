"""Jobs that profile the merged constructor table and the archive's large tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.features.constructor_tables import TARGET
from pitwall.features.facts import RaceFacts
from pitwall.features.lap_pace import MAX_LAP_MS
from pitwall.functions.numeric import clip_upper
from pitwall.operators import profiling
from pitwall.operators.density import CURVE_POINTS, density_by_group, density_curves
from pitwall.operators.sampling import SEED, sample_rows
from pitwall.plans.teams.tables import load_or_build_merged_table
from pitwall.session import run_concurrently
from pitwall.sources.archive import Archive

__all__ = [
    "constructor_column_profile",
    "constructor_density_curves",
    "constructor_histograms",
    "constructor_numeric_summary",
    "constructor_value_counts",
    "distinct_counts_approx",
    "lap_time_density_curves",
    "lap_time_quartiles_approx",
    "result_row_sample",
    "timing_histograms",
]

LARGE_TABLES = ("lap_times", "results", "pit_stops", "qualifying")
PLOTTED_MEASURES = {
    "lap_times": ("lap_ms", "lap_position"),
    "pit_stops": ("stop_ms",),
    "results": ("grid", "laps"),
}
SAMPLE_SIZE = 200


def constructor_column_profile(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Return the type, null count, distinct count and a short value list for each constructor table column."""
    return profiling.profile_columns(
        load_or_build_merged_table(Archive(spark, data_dir), tables_dir)
    )


def constructor_numeric_summary(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Compute the mean, spread, exact quartiles and outlier count of each measure in the constructor table."""
    table = load_or_build_merged_table(Archive(spark, data_dir), tables_dir)
    return profiling.numeric_summary(
        table, profiling.columns_of_type(table, "int", "double")
    )


def constructor_value_counts(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Compute value counts for the constructor table's string columns, and the class balance of its label."""
    table = load_or_build_merged_table(Archive(spark, data_dir), tables_dir)
    return profiling.value_counts(
        table, [*profiling.columns_of_type(table, "string"), TARGET]
    )


def constructor_histograms(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    bins: int = profiling.HISTOGRAM_BINS,
) -> DataFrame:
    """Compute histogram bin counts for each measure in the constructor table."""
    table = load_or_build_merged_table(Archive(spark, data_dir), tables_dir)
    return profiling.histograms(
        table, profiling.columns_of_type(table, "int", "double"), bins
    )


def constructor_density_curves(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    points: int = CURVE_POINTS,
    smoothness: float = 1.0,
) -> DataFrame:
    """Estimate a density curve to overlay on each measure's histogram, accurate to within 0.4% of its peak."""
    table = load_or_build_merged_table(Archive(spark, data_dir), tables_dir)
    return density_curves(
        table, profiling.columns_of_type(table, "int", "double"), points, smoothness
    )


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null counts and approximate distinct counts for every column of the large tables."""
    archive = Archive(spark, data_dir)
    counts = {
        name: profiling.approximate_column_counts(archive[name])
        for name in LARGE_TABLES
    }
    return profiling.union_with_label(counts, "table_name")


def lap_time_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lap time quartiles per circuit, and an exact outlier count based on them."""
    facts = RaceFacts.read(spark, data_dir)
    laps = facts.dated(facts.archive["lap_times"])
    group_columns = ["circuit_id"]
    quartiles = profiling.approximate_quartiles(laps, "lap_ms", group_columns)
    column_mapping = {
        "value_count": "lap_count",
        "p25": "p25_ms",
        "p50": "median_ms",
        "p75": "p75_ms",
    }
    return quartiles.select(
        *group_columns, *column_mapping, "outlier_count"
    ).withColumnsRenamed(column_mapping)


def lap_time_density_curves(
    spark: SparkSession,
    data_dir: str,
    points: int = CURVE_POINTS,
    smoothness: float = 1.0,
) -> DataFrame:
    """Estimate the density of each circuit's lap times in seconds, with implausibly long laps capped."""
    facts = RaceFacts.read(spark, data_dir)
    laps = facts.dated(facts.archive["lap_times"]).withColumn(
        "seconds", clip_upper(F.col("lap_ms"), MAX_LAP_MS) / 1000
    )
    return density_by_group(laps, "seconds", ["circuit_id"], points, smoothness)


def timing_histograms(
    spark: SparkSession, data_dir: str, bins: int = profiling.HISTOGRAM_BINS
) -> DataFrame:
    """Compute histograms of lap times, lap positions, pit stop times, grid positions and laps completed."""
    archive = Archive(spark, data_dir)
    histograms = run_concurrently(
        spark,
        lambda name: profiling.histograms(archive[name], PLOTTED_MEASURES[name], bins),
        PLOTTED_MEASURES,
    )
    return reduce(DataFrame.unionByName, histograms)


def result_row_sample(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of results for inspection."""
    results = Archive(spark, data_dir)["results"].select(
        "result_id",
        "race_id",
        "driver_id",
        "constructor_id",
        "grid",
        "finish_position",
        "position_order",
        "points",
    )
    return sample_rows(results, ["result_id"], size, seed)
