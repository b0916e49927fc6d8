"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pitwall.operators.hot_groups import HOT_ROWS_SETTING
from pitwall.session import changed_settings, run_concurrently
from pitwall.sources.archive import Archive, table_path
from pitwall.sources.reports import create_small_dataframe
from pitwall.sources.schemas import TABLES, column_names
from pitwall.sources.storage import save_table


def data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample data sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def force_skew_handling(spark: SparkSession, row_threshold: int):
    """Lower the skew threshold, and disable AQE partition coalescing and automatic broadcast joins."""
    return changed_settings(
        spark,
        {
            HOT_ROWS_SETTING: row_threshold,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    )


@contextmanager
def stage_sizes(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage started in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    task_counts.extend(
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )


def create_table_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame for an archive table from partial rows, filling missing columns with null."""
    columns = column_names(TABLES[name])
    return create_small_dataframe(
        spark, ([row.get(column) for column in columns] for row in rows), TABLES[name]
    )


def create_archive(spark: SparkSession, **tables: Iterable[dict]) -> Archive:
    """Create an archive from partial rows. Omitted tables are empty."""
    return Archive(
        spark,
        **{name: create_table_df(spark, name, tables.get(name, ())) for name in TABLES},
    )


def write_archive(spark: SparkSession, folder, **tables: Iterable[dict]) -> str:
    def write_table(name: str) -> None:
        save_table(
            create_table_df(spark, name, tables[name]).coalesce(1),
            table_path(str(folder), name),
        )

    run_concurrently(spark, write_table, tables)
    return str(folder)


def run_sql(query: str, folder: str, tables: Iterable[str] = TABLES) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in tables:
            path = table_path(folder, name)
            if os.path.exists(path):
                connection.read_parquet(
                    f"{path}/*.parquet" if os.path.isdir(path) else path
                ).create_view(name)
        return connection.sql(query).to_arrow_table()


def values(df: DataFrame, column: str, *order_by: str) -> list:
    return [row[column] for row in df.orderBy(*order_by).collect()]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within a tolerance."""
    left, right = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert left.column_names == right.column_names
    assert [field.type.id for field in left.schema] == [
        field.type.id for field in right.schema
    ], f"{left.schema.types} != {right.schema.types}"
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows instead of {right.num_rows}"
    for actual_row, expected_row in zip(_to_sorted_rows(left), _to_sorted_rows(right)):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in table.column_names if name not in float_columns]

    def sort_key(row: dict) -> list:
        key_values = [row[name] for name in exact_columns] + [
            row[name] and round(row[name], 6) for name in float_columns
        ]
        return [
            (value is None, str(value) if isinstance(value, list) else value)
            for value in key_values
        ]

    return sorted(table.to_pylist(), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
