"""Key-based row selection, and joins that preserve a table's grain."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.hot_groups import HotGroups, find_hot_groups
from pitwall.sources.storage import estimate_input_bytes

MAX_BROADCAST_BYTES = 8 << 20
MAX_LISTED_KEYS = 1_000

COUNT_DIFF_COL = "surplus"


class DuplicateKeyError(ValueError):
    """Raised when a table has multiple rows for a key that should be unique."""


def top_n_per_group(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    place: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number in the column ``place``.

    Spark applies the limit before the shuffle, so a large group shuffles only a few rows per task.
    """
    window = Window.partitionBy(*key).orderBy(*order_by)
    return rows.withColumn(place, F.row_number().over(window)).filter(
        F.col(place) <= count
    )


def first_per_group(
    rows: DataFrame, key: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``."""
    return top_n_per_group(rows, key, order_by, 1, "_place").drop("_place")


def attach(
    rows: DataFrame, key: Sequence[str], lookup_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Add the new columns of tables that have one row per key; null where they have none."""
    for lookup_df in lookup_dfs:
        existing_columns = set(rows.columns)
        new_columns = [
            name for name in lookup_df.columns if name not in existing_columns
        ]
        rows = rows.join(lookup_df.select(*key, *new_columns), list(key), "left")
    return rows


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    hot: HotGroups,
    spread_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join a lookup table that has one or a few rows per key, salting hot keys to avoid skew.

    Rows in hot groups are salted by the hash of ``spread_by``, and only their matching lookup rows
    are replicated. Spark's own size check decides whether to broadcast ``lookup_df``.
    """
    hot.require_within(key)
    if not hot:
        return rows.join(lookup_df, list(key), how)
    num_salts = F.when(hot.holds_row(), hot.tasks_needed).otherwise(1).cast("bigint")
    salted_df = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")


def lookup_stored(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], spread_by: str
) -> DataFrame:
    """Run :func:`lookup` against a materialized table. A small table is broadcast, skipping skew detection."""
    if estimate_input_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), list(key), "left")
    return lookup(rows, lookup_df, key, find_hot_groups(rows, key), spread_by)


def left_join_one_to_many(
    left_df: DataFrame,
    rows: DataFrame,
    key: Sequence[str],
    hot: HotGroups,
    spread_by: str,
) -> DataFrame:
    """Left join ``left_df`` to any number of ``rows`` per key; the reverse of :func:`lookup`.

    Spark cannot split the right side of a left join, so when there are hot groups, matched and
    unmatched keys are processed separately and unioned.
    """
    if not hot:
        return left_df.join(rows, list(key), "left")
    unmatched_df = left_df.join(rows.select(*key).distinct(), list(key), "left_anti")
    return unmatched_df.unionByName(
        lookup(rows, left_df, key, hot, spread_by, "inner"), allowMissingColumns=True
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` with a semi join on all columns of ``keys``."""
    return rows.join(keys, keys.columns, "left_semi").select(*rows.columns)


def build_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Bind :func:`filter_by_keys` to one materialized key column. Small key sets use ``isin`` for row group pruning."""
    (column,) = keys.columns
    key_values = [key for (key,) in keys.take(MAX_LISTED_KEYS + 1)]
    if len(key_values) > MAX_LISTED_KEYS:
        return lambda rows: filter_by_keys(rows, keys)
    predicate = F.col(column).isin(key_values)
    return lambda rows: rows.filter(predicate)


def differences(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Return rows whose counts differ between two tables, with new minus old as ``surplus``. Nulls compare equal."""
    signed_df = new_df.withColumn(COUNT_DIFF_COL, F.lit(1)).unionByName(
        old_df.withColumn(COUNT_DIFF_COL, F.lit(-1))
    )
    return net_differences(signed_df, new_df.columns)


def net_differences(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Re-aggregate the output of :func:`differences` by ``columns``, dropping differences that cancel out."""
    return (
        rows.groupBy(*columns)
        .agg(F.sum(COUNT_DIFF_COL).alias(COUNT_DIFF_COL))
        .filter(F.col(COUNT_DIFF_COL) != 0)
    )


def require_unique(rows: DataFrame, key: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError` if any key has more than one row."""
    duplicate = rows.groupBy(*key).count().filter(F.col("count") > 1).first()
    if duplicate is not None:
        raise DuplicateKeyError(
            f"Expected one row per {', '.join(key)}, but found {duplicate.asDict()}"
        )
