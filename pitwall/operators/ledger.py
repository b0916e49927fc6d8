"""Incremental window aggregates, computed from per-period totals and trailing rows instead of the full history."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.history import (
    WHOLE_GROUP,
    WindowMeasure,
    WindowOrdering,
    add_history,
    evaluate_measure,
    get_input_columns,
    get_partial_aggregates,
    trailing_rows,
)
from pitwall.operators.hot_groups import HotGroups

PERIOD_COL = "period"
FIRST_PERIOD_COL = "first_period"

# The function used to merge each kind of partial aggregate.
_MERGE_FUNCTIONS = {"sum": "sum", "count": "sum", "min": "min", "max": "max"}


class IncrementalWindowState:
    """Per-period state for computing backward-looking measures incrementally.

    Unbounded frames need the totals of earlier rows, and bounded frames need the trailing rows. A period's
    summary therefore has a bounded size regardless of its row count, and summaries can be merged across periods.

    ``period_cols`` maps each ordering's first sort column to an integer period column that is non-decreasing in
    that order. Different orderings may assign a row to different periods. Rows with a null period are excluded. A
    measure partitioned by a period column never crosses a period boundary, so it needs no summary.
    """

    def __init__(
        self, measures: Mapping[str, WindowMeasure], period_cols: Mapping[str, str]
    ) -> None:
        self._measures = measures
        self._periods = period_cols
        stateful_measures = {
            name: m
            for name, m in measures.items()
            if self.period_of(name) not in m.timeline.key
        }
        if any(
            m.statistic == "rank" or m.span.by_value or m.span.last is None
            for m in stateful_measures.values()
        ):
            raise ValueError(
                "Only sums, counts, means and extremes over earlier rows can be continued"
            )
        self._open = {
            name: m for name, m in stateful_measures.items() if m.span.first is None
        }
        self._bounded = {
            name: m for name, m in stateful_measures.items() if name not in self._open
        }

    def period_of(self, name: str) -> str:
        """Return the period column in a measure's partition key, or else the one mapped to its sort order."""
        ordering = self._measures[name].timeline
        key_period_cols = [
            column for column in self._periods.values() if column in ordering.key
        ]
        return (
            key_period_cols[0] if key_period_cols else self._periods[ordering.order[0]]
        )

    def summarise(self, df: DataFrame, hot: HotGroups) -> DataFrame:
        """Return each ``period``'s totals at the finest key grain, as ``<measure>_<statistic>``, and its trailing rows."""
        periods = F.array_compact(F.array_distinct(F.array(*self._periods.values())))
        flagged_df = self._marked(
            df.withColumn(PERIOD_COL, F.explode(periods)),
            lambda period: period == F.col(PERIOD_COL),
        )
        key = dict.fromkeys(
            column
            for m in (self._open | self._bounded).values()
            for column in _ordering_without_marker(m).key
        )
        # Any sort value from within the period orders its totals row before the rows of later periods.
        sort_values = {
            order_col: F.when(F.col(period_col) == F.col(PERIOD_COL), F.col(order_col))
            for order_col, period_col in self._periods.items()
        }
        totals_df = flagged_df.groupBy(*key, PERIOD_COL).agg(
            *(
                F.min(sort_value).alias(order_col)
                for order_col, sort_value in sort_values.items()
            ),
            *(
                F.call_function(m.statistic, F.col(m.column)).alias(m.column)
                for m in self._running_totals().values()
            ),
        )
        return (
            totals_df.unionByName(
                self._tails(flagged_df, hot), allowMissingColumns=True
            )
            if self._bounded
            else totals_df
        )

    def resume(
        self,
        summaries_df: DataFrame,
        df: DataFrame,
        hot: HotGroups,
        then: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Run :func:`add_history` incrementally, starting at each group's ``first_period``, a column of ``df``.

        ``df`` must contain all of the group's rows from that period on, and ``summaries_df`` exactly the prior periods.
        Measures that depend on summaries are null for any earlier row.
        """
        flagged_df = self._marked(df, lambda period: period >= F.col(FIRST_PERIOD_COL))
        direct_measures = {
            name: _restrict_to_marked_rows(name, m)
            for name, m in self._measures.items()
            if name not in self._open
        }

        def evaluate_from_totals(name: str) -> Column:
            def get_running_total(part: WindowMeasure) -> Column:
                total = F.col(f"{name}_{part.statistic}_so_far")
                return F.zeroifnull(total) if part.statistic == "count" else total

            return evaluate_measure(
                _restrict_to_marked_rows(name, self._open[name]), get_running_total
            )

        def finalize_measures(history_df: DataFrame) -> DataFrame:
            result_df = history_df.filter(F.isnull(PERIOD_COL)).withColumns(
                {name: evaluate_from_totals(name) for name in self._open}
            )
            return then(result_df.select(*df.columns, *self._measures))

        combined_df = flagged_df.unionByName(summaries_df, allowMissingColumns=True)
        return add_history(
            combined_df,
            direct_measures | self._running_totals(),
            hot,
            finalize_measures,
        )

    def _marked(
        self, df: DataFrame, period_filter: Callable[[Column], Column]
    ) -> DataFrame:
        """Add an inclusion flag for each measure and the row's contribution to each partial aggregate."""
        new_columns = {}
        for name, measure in self._measures.items():
            is_included = F.col(measure.mark) if measure.mark else F.lit(True)
            if name in self._open or name in self._bounded:
                is_included &= period_filter(F.col(self.period_of(name)))
            new_columns[f"in_{name}"] = is_included
            for statistic in (
                get_partial_aggregates(measure) if name in self._open else ()
            ):
                value = (
                    F.isnotnull(measure.column).cast("bigint")
                    if statistic == "count"
                    else F.col(measure.column)
                )
                new_columns[f"{name}_{statistic}"] = F.when(is_included, value)
        return df.withColumns(new_columns)

    def _running_totals(self) -> dict[str, WindowMeasure]:
        return {
            f"{name}_{statistic}_so_far": WindowMeasure(
                _ordering_without_marker(measure),
                _MERGE_FUNCTIONS[statistic],
                f"{name}_{statistic}",
                measure.span,
            )
            for name, measure in self._open.items()
            for statistic in get_partial_aggregates(measure)
        }

    def _tails(self, flagged_df: DataFrame, hot: HotGroups) -> DataFrame:
        """Return each period's trailing rows that fall within a bounded frame's lookback from the next period."""
        count_measures, lookback_conditions = {}, []
        for name, measure in self._bounded.items():
            period_ordering = replace(
                measure.timeline,
                key=(*_ordering_without_marker(measure).key, PERIOD_COL),
            )
            count_measures[f"{name}_rows"] = period_ordering.count(
                PERIOD_COL, WHOLE_GROUP
            ).among(f"in_{name}")
            count_measures[f"{name}_place"] = period_ordering.count(
                PERIOD_COL, trailing_rows()
            ).among(f"in_{name}")
            lookback_conditions.append(
                F.col(f"{name}_place") - F.col(f"{name}_rows") > measure.span.first
            )
        input_columns = get_input_columns(
            (_restrict_to_marked_rows(name, m) for name, m in self._bounded.items()),
            PERIOD_COL,
        )
        return (
            add_history(flagged_df.select(*input_columns), count_measures, hot)
            .filter(reduce(or_, lookback_conditions))
            .select(*input_columns)
        )


def _ordering_without_marker(measure: WindowMeasure) -> WindowOrdering:
    return replace(
        measure.timeline,
        key=tuple(name for name in measure.timeline.key if name != measure.mark),
    )


def _restrict_to_marked_rows(name: str, measure: WindowMeasure) -> WindowMeasure:
    return replace(measure, timeline=_ordering_without_marker(measure)).among(
        f"in_{name}"
    )
