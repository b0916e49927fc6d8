"""Helpers for joining an operator's results back to its input DataFrame, regardless of its other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.corpus import text_or_empty

MAX_BROADCAST_ROWS = 1_000_000


def get_unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    return "_" * (max(map(len, df.columns)) + 1)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column of the same name."""
    temp_col = get_unused_column_name(df)
    nested_df = df.withColumn(temp_col, struct)
    return nested_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in nested_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def fingerprint() -> Column:
    """Return a hash of the text. With ``doc_id``, it forms a join key that works even for null or duplicate ids."""
    return F.xxhash64(text_or_empty()).alias("fingerprint")


def select_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``decisions``, unmodified and deduplicated by id and text."""
    key_col = get_unused_column_name(documents)
    # Use a string join key: a struct would be cast for the join, forcing a second shuffle of the text to deduplicate.
    kept_keys_df = decisions.filter("kept").select(
        F.concat_ws(" ", "fingerprint", "doc_id").alias(key_col)
    )
    keyed_df = documents.withColumn(
        key_col, F.concat_ws(" ", fingerprint(), F.col("doc_id").cast("bigint"))
    )
    return (
        keyed_df.join(kept_keys_df.distinct(), key_col)
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a staged, narrow DataFrame if it has few rows. Larger ones use a shuffle join."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
