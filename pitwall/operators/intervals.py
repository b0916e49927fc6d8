"""Interval join: match each row to the intervals that contain its point in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bins at each grid level are 2 ** 4 times as wide as those at the previous level.
_GRID_BITS = 4


def interval_join(
    df: DataFrame, point: Column, intervals_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join ``intervals_df`` on ``key`` and ``start <= point < end``.

    Points are bigints, and nulls never match. Each interval is binned at the finest of a few grid levels where it
    spans at most two bins, and each row probes its own bin at every level in use. A row is thus compared only with
    nearby intervals, however many its key has, and a hot key is spread across bins. A row is returned with nulls
    once per level without a match. ``intervals_df`` is read twice, so pass a materialized table.
    """
    length_bits = F.length(F.bin(F.col("end") - F.col("start")))
    shift = (F.ceil(length_bits / _GRID_BITS) * _GRID_BITS).cast("int")
    valid_intervals_df = intervals_df.filter(F.col("start") < F.col("end")).withColumn(
        "_shift", F.least(shift, F.lit(63))
    )
    grid_shifts = [
        grid_shift
        for (grid_shift,) in valid_intervals_df.select("_shift").distinct().collect()
    ] or [0]

    def get_bin(value: Column) -> Column:
        return F.call_function("shiftright", value, F.col("_shift"))

    binned_df = valid_intervals_df.withColumn(
        "_cell",
        F.explode(F.sequence(get_bin(F.col("start")), get_bin(F.col("end") - 1))),
    )
    probe_df = df.withColumn("_shift", F.explode(F.lit(grid_shifts))).withColumn(
        "_cell", get_bin(point)
    )
    key_aliases = {name: f"_filed{name}" for name in (*key, "_shift", "_cell")}
    key_conditions = [
        F.col(left_col) == F.col(right_col)
        for left_col, right_col in key_aliases.items()
    ]
    range_conditions = [point >= F.col("start"), point < F.col("end")]
    joined_df = probe_df.join(
        binned_df.withColumnsRenamed(key_aliases),
        key_conditions + range_conditions,
        "left",
    )
    return joined_df.drop("_shift", "_cell", *key_aliases.values())
