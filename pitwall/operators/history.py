"""Exact window aggregates that scale to groups of any size.

Define a :class:`WindowOrdering`, build measures from it and add them in one call::

    career = WindowOrdering(key=("driver_id",), order=("race_date", "race_id"))
    add_history(rows, {"form": career.mean("points", preceding_rows(5))})

Non-skewed groups use regular windows and share one shuffle. Hot groups are range-partitioned into
slices that run in parallel, once for all windows with the same sort order. Each slice receives
carry rows from the other slices: their totals for unbounded frames, and the immediately preceding
rows for bounded frames.

A task holds a sorted copy of its rows for every window ordering, which Spark ignores when it sizes tasks
by shuffle bytes. When the row count is known, tasks are therefore sized by ``spark.pitwall.taskRows``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitwall.operators.hot_groups import HotGroups, find_hot_groups
from pitwall.session import memory_bounded_task_count, max_rows_per_task
from pitwall.sources.storage import stage

_AGGREGATES = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}
_SLICE_COL = "_slice"

# Rows carried between slices are tagged with their target window ordering. Some hold totals instead of raw values.
_CARRY_TARGET_COL = "_handed_for"
_IS_TOTALS_COL = "_holds_totals"


@dataclass(frozen=True)
class WindowFrame:
    """Window frame bounds, as offsets from the current row; ``None`` means unbounded.

    With ``by_value`` this is a range frame: the offsets apply to the value of the single order column.
    """

    first: int | None
    last: int | None
    by_value: bool = False

    def frame(self, window: WindowSpec) -> WindowSpec:
        start = Window.unboundedPreceding if self.first is None else self.first
        end = Window.unboundedFollowing if self.last is None else self.last
        return (
            window.rangeBetween(start, end)
            if self.by_value
            else window.rowsBetween(start, end)
        )


WHOLE_GROUP = WindowFrame(None, None)
LOWER_VALUES = WindowFrame(None, -1, by_value=True)


def preceding_rows_between(min_lag: int, max_lag: int | None) -> WindowFrame:
    """Return a frame covering ``min_lag`` to ``max_lag`` rows before the current row."""
    if min_lag < 0 or (min_lag > 1 if max_lag is None else max_lag < min_lag):
        raise ValueError(f"Cannot look from {min_lag} to {max_lag} rows back")
    return WindowFrame(None if max_lag is None else -max_lag, -min_lag)


def preceding_rows(count: int | None = None) -> WindowFrame:
    """Return a frame of the ``count`` rows before the current row, unbounded by default."""
    return preceding_rows_between(1, count)


def trailing_rows(count: int | None = None) -> WindowFrame:
    """Return a frame of the last ``count`` rows including the current row, unbounded by default."""
    return preceding_rows_between(0, None if count is None else count - 1)


@dataclass(frozen=True)
class WindowOrdering:
    """A window partitioned by ``key`` and sorted by ``order`` with nulls last.

    Row-based frames need a deterministic order, so end ``order`` with a unique tiebreaker column.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    descending: bool = False

    def sum(self, column: str, frame: WindowFrame) -> WindowMeasure:
        return WindowMeasure(self, "sum", column, frame)

    def mean(self, column: str, frame: WindowFrame) -> WindowMeasure:
        return WindowMeasure(self, "mean", column, frame)

    def min(self, column: str, frame: WindowFrame) -> WindowMeasure:
        return WindowMeasure(self, "min", column, frame)

    def max(self, column: str, frame: WindowFrame) -> WindowMeasure:
        return WindowMeasure(self, "max", column, frame)

    def count(self, column: str, frame: WindowFrame) -> WindowMeasure:
        return WindowMeasure(self, "count", column, frame)

    def lag(self, column: str) -> WindowMeasure:
        """Return a measure for the previous row's value."""
        return WindowMeasure(self, "min", column, preceding_rows(1))

    def rank(self) -> WindowMeasure:
        """Return a rank measure: one plus the number of strictly earlier rows, so ties share the minimum rank."""
        return WindowMeasure(self, "rank", self.order[0], preceding_rows())

    def sort_keys(self, backwards: bool = False) -> list[Column]:
        if backwards:
            direction = F.asc_nulls_first if self.descending else F.desc_nulls_first
        else:
            direction = F.desc_nulls_last if self.descending else F.asc_nulls_last
        return [direction(name) for name in self.order]


@dataclass(frozen=True)
class WindowMeasure:
    """A window aggregate over one column. Nulls count toward the frame size but are not aggregated."""

    timeline: WindowOrdering
    statistic: str
    column: str
    span: WindowFrame
    min_values: int = 1
    default: float | None = None
    mark: str | None = None

    def at_least(self, min_values: int) -> WindowMeasure:
        """Make the result null unless the frame has at least ``min_values`` non-null values."""
        return replace(self, min_values=min_values)

    def or_else(self, default: float | None) -> WindowMeasure:
        """Fall back to ``default`` when the aggregate is null."""
        return replace(self, default=default)

    def among(self, mark: str) -> WindowMeasure:
        """Restrict the measure to rows where the boolean column ``mark`` is true; other rows get null."""
        return replace(
            self,
            timeline=replace(self.timeline, key=(*self.timeline.key, mark)),
            mark=mark,
        )


def get_input_columns(
    measures: Iterable[WindowMeasure], *extra_columns: str
) -> list[str]:
    """Return ``extra_columns`` followed by the columns the measures read, deduplicated."""
    measure_columns = (
        name
        for m in measures
        for name in (*m.timeline.key, *m.timeline.order, m.column)
    )
    return list(dict.fromkeys((*extra_columns, *measure_columns)))


def detect_window_skew(
    rows: DataFrame, measures: Mapping[str, WindowMeasure]
) -> HotGroups:
    """Count a materialized table's rows and find the groups too large to compute these measures in one task."""
    max_rows = max_rows_per_task(rows.sparkSession, _count_sorts(measures))
    return find_hot_groups(
        rows, _common_partition_key(measures.values()), max_rows
    ).out_of(rows.count())


def add_history(
    rows: DataFrame,
    measures: Mapping[str, WindowMeasure],
    hot: HotGroups | None = None,
    then: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add one column per measure. The measures must share at least one partition key column.

    Hot groups are detected from ``rows``, unless the caller passes ``hot`` from a cheaper source.
    ``then`` is an additional per-group transform. It is applied before non-skewed and hot groups
    are unioned, which avoids a second shuffle of the non-skewed groups.
    """
    partition_key = _common_partition_key(measures.values())
    if not partition_key:
        raise ValueError(
            "The timelines have no key column in common; see add_sliced_history"
        )
    if hot is None:
        hot = find_hot_groups(rows, partition_key)
    hot.require_within(partition_key)

    non_skewed_df = rows.filter(~hot.holds_row()) if hot else rows
    if num_partitions := memory_bounded_task_count(
        rows.sparkSession, hot.table_rows - hot.hot_rows, _count_sorts(measures)
    ):
        non_skewed_df = non_skewed_df.repartition(num_partitions, *partition_key)
    elif any(
        len(measure.timeline.key) > len(partition_key) for measure in measures.values()
    ):
        non_skewed_df = non_skewed_df.repartition(*partition_key)
    non_skewed_df = then(
        non_skewed_df.withColumns(
            {
                name: evaluate_measure(m, _aggregate_over_group)
                for name, m in measures.items()
            }
        )
    )
    if not hot:
        return non_skewed_df
    return non_skewed_df.unionByName(
        then(add_sliced_history(rows.filter(hot.holds_row()), measures, hot.hot_rows))
    )


def add_sliced_history(
    rows: DataFrame, measures: Mapping[str, WindowMeasure], row_count: int = 0
) -> DataFrame:
    """Like :func:`add_history`, for input with only large groups or a single global group (no key).

    An approximate ``row_count`` is used to choose enough slices to bound the size of each.
    """
    measures_by_ordering: dict[WindowOrdering, dict[str, WindowMeasure]] = {}
    for name, measure in measures.items():
        measures_by_ordering.setdefault(
            _get_slice_ordering(measure, measures.values()), {}
        )[name] = measure
    for ordering, slice_measures in measures_by_ordering.items():
        rows = _add_measures_by_slice(
            rows,
            ordering,
            slice_measures,
            memory_bounded_task_count(
                rows.sparkSession, row_count, _count_sorts(slice_measures)
            ),
        )
    return rows


def _count_sorts(measures: Mapping[str, WindowMeasure]) -> int:
    return len({measure.timeline for measure in measures.values()})


def _common_partition_key(measures: Iterable[WindowMeasure]) -> list[str]:
    first_key, *other_keys = (
        [name for name in m.timeline.key if name != m.mark] for m in measures
    )
    return [name for name in first_key if all(name in key for key in other_keys)]


def _get_slice_ordering(
    measure: WindowMeasure, measures: Iterable[WindowMeasure]
) -> WindowOrdering:
    """Return the longest sort order that extends the measure's, or its own if ties must stay in one slice."""
    ordering = measure.timeline
    orders = (
        other.timeline.order
        for other in measures
        if other.timeline.descending == ordering.descending
    )
    longest_order = max(
        (order for order in orders if order[: len(ordering.order)] == ordering.order),
        key=len,
    )
    return WindowOrdering(
        (),
        (
            ordering.order
            if measure.statistic == "rank" or measure.span.by_value
            else longest_order
        ),
        ordering.descending,
    )


def get_partial_aggregates(measure: WindowMeasure) -> dict[str, WindowMeasure]:
    """Decompose a measure into partial aggregates that can be merged across slices."""
    statistics = (
        ["sum", "count"] if measure.statistic == "mean" else [measure.statistic]
    )
    if measure.min_values > 1:
        statistics.append("count")
    return {
        name: WindowMeasure(measure.timeline, name, measure.column, measure.span)
        for name in statistics
    }


def evaluate_measure(
    measure: WindowMeasure, compute_partial: Callable[[WindowMeasure], Column]
) -> Column:
    """Build a measure's column expression, calling ``compute_partial`` for each partial aggregate."""
    parts = {
        name: compute_partial(part)
        for name, part in get_partial_aggregates(measure).items()
    }
    if measure.statistic == "mean":
        value = F.try_divide(parts["sum"], parts["count"])
    else:
        value = parts[measure.statistic]
    if measure.min_values > 1:
        value = F.when(parts["count"] >= measure.min_values, value)
    if measure.default is not None:
        value = F.coalesce(value, F.lit(measure.default))
    return value if measure.mark is None else F.when(F.col(measure.mark), value)


def _aggregate_over_group(part: WindowMeasure) -> Column:
    window = Window.partitionBy(*part.timeline.key).orderBy(*part.timeline.sort_keys())
    if part.statistic == "rank":
        return F.rank().over(window).cast("bigint")
    return _AGGREGATES[part.statistic](part.column).over(part.span.frame(window))


def _add_measures_by_slice(
    rows: DataFrame,
    slice_ordering: WindowOrdering,
    measures: Mapping[str, WindowMeasure],
    num_slices: int | None,
) -> DataFrame:
    range_keys = [
        *_common_partition_key(measures.values()),
        *slice_ordering.sort_keys(),
    ]
    # Range boundaries are sampled, so materialize the result to keep slice IDs stable.
    partitioned_df = (
        rows.repartitionByRange(num_slices, *range_keys)
        if num_slices
        else rows.repartitionByRange(*range_keys)
    )
    sliced_df = stage(
        partitioned_df.withColumn(_SLICE_COL, F.spark_partition_id()), "slices"
    )

    parts = list(
        dict.fromkeys(
            part
            for measure in measures.values()
            for part in get_partial_aggregates(measure).values()
        )
    )
    orderings = list(dict.fromkeys(part.timeline for part in parts))
    carry_cols = {
        part: f"_carried_{index}"
        for index, part in enumerate(parts)
        if part.span.first is None
    }
    combined_df = sliced_df.withColumns(
        {_CARRY_TARGET_COL: F.lit(None).cast("int"), _IS_TOTALS_COL: F.lit(False)}
    )
    for ordering_id, ordering in enumerate(orderings):
        bounded_parts = [
            part
            for part in parts
            if part.timeline == ordering and part not in carry_cols
        ]
        total_cols = {
            part: name for part, name in carry_cols.items() if part.timeline == ordering
        }
        carry_dfs = (
            [_get_overlap_rows(sliced_df, ordering, bounded_parts)]
            if bounded_parts
            else []
        )
        carry_dfs += (
            [_get_other_slice_totals(sliced_df, ordering, total_cols)]
            if total_cols
            else []
        )
        for carry_df in carry_dfs:
            combined_df = combined_df.unionByName(
                carry_df.withColumn(_CARRY_TARGET_COL, F.lit(ordering_id)),
                allowMissingColumns=True,
            )
    # Partition by slice ID so each slice gets its own task; hash partitioning would cause collisions.
    combined_df = combined_df.repartitionById(len(sliced_df.inputFiles()), _SLICE_COL)
    membership_cols = {
        ordering: f"_takes_part_{ordering_id}"
        for ordering_id, ordering in enumerate(orderings)
    }
    membership_flags = {
        name: F.coalesce(_CARRY_TARGET_COL, F.lit(ordering_id)) == ordering_id
        for ordering_id, name in enumerate(membership_cols.values())
    }
    combined_df = combined_df.withColumns(membership_flags)

    def compute_partial(part: WindowMeasure) -> Column:
        return _aggregate_over_slices(
            part, membership_cols[part.timeline], carry_cols.get(part)
        )

    combined_df = combined_df.withColumns(
        {
            name: evaluate_measure(measure, compute_partial)
            for name, measure in measures.items()
        }
    )
    return combined_df.filter(F.isnull(_CARRY_TARGET_COL)).drop(
        _SLICE_COL,
        _CARRY_TARGET_COL,
        _IS_TOTALS_COL,
        *membership_flags,
        *carry_cols.values(),
    )


def _aggregate_over_slices(
    part: WindowMeasure, membership_col: str, carry_col: str | None
) -> Column:
    """Aggregate over one slice and its carry rows. Overlap rows contribute only to bounded frames."""
    is_local_row = F.isnull(_CARRY_TARGET_COL)
    # Sort the totals row last so it does not shift row-based frames.
    sort_keys = (
        part.timeline.sort_keys()
        if part.span.by_value
        else [F.col(_IS_TOTALS_COL), *part.timeline.sort_keys()]
    )
    window = Window.partitionBy(*part.timeline.key, _SLICE_COL, membership_col).orderBy(
        *sort_keys
    )
    if carry_col is None:
        return _AGGREGATES[part.statistic](part.column).over(part.span.frame(window))
    if part.statistic == "rank":
        local_agg = F.rank().over(window) - F.count_if(~is_local_row).over(
            part.span.frame(window)
        )
    else:
        local_agg = _AGGREGATES[part.statistic](
            F.when(is_local_row, F.col(part.column))
        ).over(part.span.frame(window))
    return _merge_aggregates(
        part.statistic, F.max(carry_col).over(WHOLE_GROUP.frame(window)), local_agg
    )


def _get_overlap_rows(
    sliced_df: DataFrame, timeline: WindowOrdering, parts: list[WindowMeasure]
) -> DataFrame:
    """Return copies of the rows immediately preceding each slice, up to the longest frame's lookback."""
    lookback = max(-part.span.first for part in parts)
    columns = [name for name in get_input_columns(parts) if name not in timeline.key]
    reverse_window = Window.partitionBy(*timeline.key, _SLICE_COL).orderBy(
        *timeline.sort_keys(backwards=True)
    )
    tails_df = (
        sliced_df.withColumn("_from_end", F.row_number().over(reverse_window))
        .filter(F.col("_from_end") <= lookback)
        .groupBy(*timeline.key, _SLICE_COL)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("_from_end", *columns)), asc=False
            ).alias("_tail")
        )
    )
    # A slice may be shorter than the lookback, but each has at least one row, so that many slices suffice.
    preceding_slices = (
        Window.partitionBy(*timeline.key).orderBy(_SLICE_COL).rowsBetween(-lookback, -1)
    )
    overlap_rows = F.slice(
        F.reverse(F.flatten(F.collect_list("_tail").over(preceding_slices))),
        1,
        lookback,
    )
    return (
        tails_df.withColumn("_nearest", overlap_rows)
        .select(
            *timeline.key,
            _SLICE_COL,
            F.lit(False).alias(_IS_TOTALS_COL),
            F.inline("_nearest"),
        )
        .drop("_from_end")
    )


def _get_other_slice_totals(
    sliced_df: DataFrame,
    timeline: WindowOrdering,
    carry_cols: Mapping[WindowMeasure, str],
) -> DataFrame:
    """Return one row per group and slice with the other slices' contribution to unbounded frames."""
    slice_window = Window.partitionBy(*timeline.key).orderBy(_SLICE_COL)
    totals, contributions = [], []
    for part, name in carry_cols.items():
        total = (
            F.count("*")
            if part.statistic == "rank"
            else _AGGREGATES[part.statistic](part.column)
        )
        combined = _AGGREGATES[
            part.statistic if part.statistic in ("min", "max") else "sum"
        ](name)
        contribution = combined.over(preceding_rows().frame(slice_window))
        if part.span == WHOLE_GROUP:
            contribution = _merge_aggregates(
                part.statistic,
                contribution,
                combined.over(WindowFrame(1, None).frame(slice_window)),
            )
        totals.append(total.alias(name))
        contributions.append(contribution.alias(name))
    slice_totals_df = sliced_df.groupBy(*timeline.key, _SLICE_COL).agg(*totals)
    return slice_totals_df.select(
        *timeline.key, _SLICE_COL, F.lit(True).alias(_IS_TOTALS_COL), *contributions
    )


def _merge_aggregates(statistic: str, left: Column, right: Column) -> Column:
    if statistic in ("min", "max"):
        return F.least(left, right) if statistic == "min" else F.greatest(left, right)
    return F.coalesce(left + right, left, right)
