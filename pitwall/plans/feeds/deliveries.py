"""Jobs that ingest source CSV files into the archive, or infer a schema for files without one."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import profiling
from pitwall.operators.keyed import first_per_group, filter_by_keys
from pitwall.session import changed_settings, run_concurrently
from pitwall.sources.archive import table_path
from pitwall.sources.csv_files import read_source_csv
from pitwall.sources.normalised_csv import SERIES, SHARED_TABLES, read_normalised
from pitwall.sources.reports import save_report, create_small_dataframe
from pitwall.sources.schemas import CSV_TABLES, table_schema
from pitwall.sources.storage import list_folder, overwrite_partitions, save_table
from pitwall.sources.undeclared_csv import (
    DEFAULT_NULL_VALUES,
    read_csv_with_inferred_schema,
)

__all__ = [
    "load_csv_archive",
    "load_normalised_archive",
    "profile_csv",
    "profile_csv_folder",
]

# By default, partition discovery runs one task per directory, and every table has a directory per series.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def load_csv_archive(spark: SparkSession, csv_dir: str, data_dir: str) -> DataFrame:
    """Load the source CSV files into the archive in ``data_dir`` as typed tables and return per-column counts.

    All headers are validated before any table is overwritten.
    """
    tables = dict(
        zip(
            CSV_TABLES,
            run_concurrently(
                spark, partial(read_csv_table, spark, csv_dir), CSV_TABLES
            ),
        )
    )

    def write_and_profile(name: str) -> DataFrame:
        return profiling.column_counts(
            save_table(tables[name], table_path(data_dir, name))
        )

    return profiling.union_with_label(
        dict(zip(tables, run_concurrently(spark, write_and_profile, tables))),
        "table_name",
    )


def load_normalised_archive(
    spark: SparkSession, deliveries: Mapping[int, str], data_dir: str
) -> DataFrame:
    """Load series published as normalised camelCase files into the archive and return per-column counts.

    ``deliveries`` maps each series to its source folder. All headers are validated first, and only the
    partitions of the loaded series are overwritten. Drivers and constructors are deduplicated, keeping the
    record with the lowest series id, but are counted in the report for every series that lists them.
    """
    deliveries = {int(series): folder for series, folder in deliveries.items()}
    loaded_series = create_small_dataframe(spark, zip(deliveries), f"{SERIES} bigint")

    def write_and_profile(name: str) -> DataFrame:
        key = SHARED_TABLES.get(name)
        path = table_path(data_dir, f"{name}_by_series" if key else name)
        overwrite_partitions(
            tables[name],
            path,
            SERIES,
            lambda series: series in deliveries,
            format="parquet",
        )
        saved_df = spark.read.schema(tables[name].schema).parquet(path)
        if key:
            deduplicated_df = save_table(
                first_per_group(saved_df, [key], SERIES).drop(SERIES),
                table_path(data_dir, name),
            )
            saved_df = (
                saved_df.select(SERIES, key).distinct().join(deduplicated_df, key)
            )
        return profiling.column_counts(
            filter_by_keys(saved_df, loaded_series).drop("loaded_at"), loaded_series
        )

    with changed_settings(
        spark, {_LISTING_PARALLELISM_SETTING: spark.sparkContext.defaultParallelism}
    ):
        tables = read_normalised(spark, deliveries)
        report = profiling.union_with_label(
            dict(zip(tables, run_concurrently(spark, write_and_profile, tables))),
            "table_name",
        )
    return report.select(
        SERIES, "table_name", "column_name", "row_count", "null_count", "distinct_count"
    )


def profile_csv(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    missing: Sequence[str] = DEFAULT_NULL_VALUES,
) -> DataFrame:
    """Infer the schema of a CSV table with a header row, save it as Parquet and profile it.

    ``csv_path`` is a file or folder named ``<name>.csv``. The table is saved as ``<name>.parquet`` and its
    profile under ``profiles``. Fields that exactly match a value in ``missing`` are read as null.
    """
    name = _table_name(csv_path)
    saved_df = save_table(
        read_csv_with_inferred_schema(spark, csv_path, missing),
        table_path(output_dir, name),
    )
    profile = profiling.union_with_label(
        {name: profiling.describe(saved_df)}, "table_name"
    )
    return save_report(profile, f"{output_dir}/profiles", name)


def profile_csv_folder(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    missing: Sequence[str] = DEFAULT_NULL_VALUES,
) -> DataFrame:
    """Save and profile each ``<name>.csv`` in a folder as a separate table with an inferred schema."""
    paths = [
        f"{csv_dir}/{name}"
        for name in list_folder(spark, csv_dir)
        if name.endswith(".csv")
    ]
    if not paths:
        raise FileNotFoundError(
            f"{csv_dir} holds no file or folder whose name ends in .csv"
        )
    profiles = run_concurrently(
        spark, lambda path: profile_csv(spark, path, output_dir, missing), paths
    )
    return reduce(DataFrame.unionByName, profiles)


def read_csv_table(
    spark: SparkSession, csv_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the file or folder ``<name>.csv`` with its declared schema, optionally selecting only ``columns``."""
    return read_source_csv(spark, f"{csv_dir}/{name}.csv", table_schema(name), columns)


def _table_name(csv_path: str) -> str:
    return csv_path.rstrip("/").rpartition("/")[2].removesuffix(".csv")
