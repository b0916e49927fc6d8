"""Job reporting helpers: table sizes, null counts and small result tables."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitwall.sources.storage import save_table, write_file

log = logging.getLogger("pitwall")

MAX_LOGGED_ROWS = 25


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid running Python tasks."""
    parsed_schema = StructType.fromDDL(schema)
    records = [dict(zip(parsed_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(parsed_schema)), parsed_schema
    )


def save_and_describe(
    df: DataFrame, path: str, save: Callable[[DataFrame, str], DataFrame] = save_table
) -> DataFrame:
    """Save a table with a ``_description.json`` of its shape and null counts, gathered during the write."""
    observation = Observation()
    count_exprs = (
        F.count(f"`{name.replace('`', '``')}`").alias(name) for name in df.columns
    )
    saved_df = save(
        df.observe(observation, F.count("*").alias("*"), *count_exprs), path
    )
    non_null_counts = observation.get
    row_count = non_null_counts.pop("*", 0)
    null_counts = {name: row_count - count for name, count in non_null_counts.items()}
    description = {"rows": row_count, "columns": len(df.columns), "nulls": null_counts}
    write_file(
        df.sparkSession, f"{path}/_description.json", json.dumps(description).encode()
    )
    log.info("Saved %d rows and %d columns to %s", row_count, len(df.columns), path)
    log.info("Nulls per column: %s", null_counts)
    return saved_df


def save_report(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Save a report as the table ``folder/name``, and log its first rows."""
    saved_df = save_table(df, f"{folder}/{name}")
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s:%s",
            name,
            "".join(f"\n  {row.asDict()}" for row in saved_df.take(MAX_LOGGED_ROWS)),
        )
    return saved_df
