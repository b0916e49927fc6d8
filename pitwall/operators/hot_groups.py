"""Skew detection: find the few groups that are too large for one task.

Windows and joins shuffle all rows of a key to one partition. That is the cheapest plan for most keys
but a bottleneck for a key that holds a large fraction of the table. Operators use this module to
identify those hot keys and split only them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.session import (
    memory_bounded_task_count,
    get_shuffle_partitions,
    max_rows_per_task,
)
from pitwall.sources.storage import estimate_input_bytes

HOT_ROWS_SETTING = "spark.pitwall.hotGroupRows"
DEFAULT_HOT_ROWS = 500_000

# An input no larger than this many bytes times the row limit fits in a single task.
_BYTES_PER_ROW = 24

# Group sizes are estimated from a sample in which a group at the row limit has about this many rows.
_SAMPLED_ROWS_AT_LIMIT = 1_000


@dataclass(frozen=True)
class HotGroups:
    """Oversized groups, identified by the hash of their key. Falsy when there are none.

    They account for about ``hot_rows`` of the ``table_rows``; either is 0 if unknown. The listed groups
    and these counts affect only partitioning, never results.
    """

    key: tuple[str, ...] = ()
    hashes: tuple[int, ...] = ()
    tasks_needed: int = 1
    hot_rows: int = 0
    table_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def out_of(self, table_rows: int) -> HotGroups:
        """Return a copy with the table's approximate row count set."""
        return replace(self, table_rows=table_rows)

    def holds_row(self) -> Column:
        """Return a predicate that is true for rows in a hot group and false otherwise; never null."""
        return _hash_key(self.key).isin(*self.hashes)

    def require_within(self, key: Sequence[str]) -> None:
        """Raise if grouping by ``key`` could mix hot and non-hot rows in one group."""
        if not set(self.key) <= set(key):
            raise ValueError(
                f"Hot groups by {self.key} would cut across the groups by {tuple(key)}"
            )


NO_HOT_GROUPS = HotGroups()


def find_hot_groups(
    df: DataFrame, key: Sequence[str], max_rows: float = math.inf, row_count: int = 0
) -> HotGroups:
    """Find groups with more than ``spark.pitwall.hotGroupRows`` rows in one scan of the key columns.

    Only the largest groups are returned, at most one per shuffle partition. Any remaining group is
    smaller than an average partition and needs no splitting. An empty key treats the whole table
    as one group. Memory-intensive operations can lower the limit with ``max_rows``.
    Passing ``row_count`` prevents a highly compressed table from being mistaken for a small one.
    """
    spark = df.sparkSession
    row_limit = min(
        int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))), max_rows
    )
    if (
        row_count <= row_limit
        and estimate_input_bytes(df) <= row_limit * _BYTES_PER_ROW
    ):
        return NO_HOT_GROUPS
    num_partitions = get_shuffle_partitions(spark)
    fraction = min(_SAMPLED_ROWS_AT_LIMIT / row_limit, 1.0)
    sample_df = df.select(*key).sample(fraction, seed=0)
    sizes_df = sample_df.groupBy(_hash_key(key)).agg(
        (F.count("*") / fraction).alias("size")
    )
    hot_sizes = dict(
        sizes_df.filter(F.col("size") > row_limit)
        .orderBy(F.desc("size"))
        .limit(num_partitions)
        .collect()
    )
    tasks_needed = math.ceil(max(hot_sizes.values(), default=1) / row_limit)
    return HotGroups(
        tuple(key),
        tuple(hot_sizes),
        min(tasks_needed, num_partitions),
        round(sum(hot_sizes.values())),
    )


def aggregate_with_skew_handling(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a materialized table by a possibly high-cardinality key, bounding the groups per task.

    The few hot groups use the usual map-side partial aggregation, so their rows are never shuffled to one task.
    """
    spark, row_count = df.sparkSession, df.count()
    if not memory_bounded_task_count(spark, row_count):
        return df.groupBy(*key).agg(*aggregates)
    hot = find_hot_groups(df, key, max_rows_per_task(spark), row_count)
    non_skewed_df = df.filter(~hot.holds_row()) if hot else df
    if num_partitions := memory_bounded_task_count(spark, row_count - hot.hot_rows):
        non_skewed_df = non_skewed_df.repartition(num_partitions, *key)
    aggregated_df = non_skewed_df.groupBy(*key).agg(*aggregates)
    return (
        aggregated_df.unionByName(
            df.filter(hot.holds_row()).groupBy(*key).agg(*aggregates)
        )
        if hot
        else aggregated_df
    )


def _hash_key(key: Sequence[str]) -> Column:
    return F.xxhash64(*key or [F.lit(0)])
