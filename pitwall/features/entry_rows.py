"""Combine the archive's sources keyed by race and driver in a single shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.features.facts import ENTRY_KEY, RaceFacts
from pitwall.operators.history import (
    WHOLE_GROUP,
    WindowOrdering,
    add_history,
    preceding_rows,
)

# Flag columns that select one representative row at each grain. For example, a measure that counts
# races rather than results is filtered with ``among(IS_ENTRY)``.
IS_RESULT = "is_result"
IS_START = "is_start"
IS_ENTRY = "is_entry"


def entry_rows(
    facts: RaceFacts, result_columns: Sequence[str], entry_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Return every result, enriched with the columns of ``entry_dfs``, which have one row per race and driver.

    The added columns are populated only on an entry's first result (lowest ``result_id``). An entry with no
    result gets a placeholder row with all grain flags false. ``is_start`` flags the entry's first result for
    each constructor. ``best_grid`` is the minimum over the start's rows and ``best_position`` over the entry's.
    """
    results_df = facts.archive["results"].select(
        *dict.fromkeys(
            (
                *ENTRY_KEY,
                "result_id",
                "constructor_id",
                "grid",
                "position_order",
                *result_columns,
            )
        )
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), entry_dfs, results_df
    )
    extra_columns = [
        name for name in combined_df.columns if name not in results_df.columns
    ]
    entry_window = WindowOrdering(ENTRY_KEY, ("result_id",))
    start_window = WindowOrdering((*ENTRY_KEY, "constructor_id"), ("result_id",))
    measures = {
        "rows_before": entry_window.count("race_id", preceding_rows()),
        "best_position": entry_window.min("position_order", WHOLE_GROUP),
        **{
            f"entry_{name}": entry_window.max(name, WHOLE_GROUP)
            for name in extra_columns
        },
        "starts_before": start_window.count("result_id", preceding_rows()),
        "best_grid": start_window.min("grid", WHOLE_GROUP),
    }
    is_result = F.isnotnull("result_id")
    is_first = F.col("rows_before") == 0
    hot_keys = facts.hot("results", *ENTRY_KEY).out_of(
        results_df.count() * (1 + len(entry_dfs))
    )
    return (
        add_history(combined_df, measures, hot_keys)
        .filter(is_result | is_first)
        .select(
            *results_df.columns,
            "best_position",
            "best_grid",
            *(
                F.when(is_first, F.col(f"entry_{name}")).alias(name)
                for name in extra_columns
            ),
            is_result.alias(IS_RESULT),
            (is_result & (F.col("starts_before") == 0)).alias(IS_START),
            (is_result & is_first).alias(IS_ENTRY),
        )
    )
