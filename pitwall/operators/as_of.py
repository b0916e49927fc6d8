"""As-of join: match each row to the latest event at or before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.history import WindowOrdering, add_history, trailing_rows
from pitwall.operators.hot_groups import HotGroups


def as_of_join(
    df: DataFrame,
    time_col: Column,
    events_df: DataFrame,
    join_keys: Sequence[str],
    output_col: str,
    hot_groups: HotGroups | None = None,
) -> DataFrame:
    """Add the latest event that matches on ``join_keys`` at or before ``time_col``, as the struct ``output_col``.

    The non-key columns of ``events_df`` must be ordered as time, tie-breakers (the greatest wins),
    then values. Null keys and times never match. Rows and events are unioned and sorted rather than
    joined pairwise, so the cost scales with their combined size, and hot keys are sliced to limit skew.
    """
    event_cols = events_df.drop(*join_keys).columns
    valid_events_df = events_df.dropna(subset=[*join_keys, event_cols[0]]).select(
        *join_keys, event_cols[0], F.struct(*event_cols), F.lit(False)
    )
    probe_df = df.withColumns({"_time": time_col, "_is_row": F.lit(True)})
    union_df = probe_df.unionByName(
        valid_events_df.toDF(*join_keys, "_time", output_col, "_is_row"),
        allowMissingColumns=True,
    )
    latest_event = WindowOrdering(tuple(join_keys), ("_time", "_is_row")).max(
        output_col, trailing_rows()
    )
    matched_df = add_history(union_df, {"_latest": latest_event}, hot_groups).filter(
        "_is_row"
    )
    return matched_df.select(
        *df.columns, F.when(F.isnotnull("_time"), F.col("_latest")).alias(output_col)
    )
