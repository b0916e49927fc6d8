"""Per-race fact tables and window orderings used to compute historical features."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.numeric import to_indicator
from pitwall.operators.history import (
    WindowMeasure,
    WindowOrdering,
    add_history,
    get_input_columns,
)
from pitwall.operators.hot_groups import NO_HOT_GROUPS, HotGroups, find_hot_groups
from pitwall.operators.keyed import attach
from pitwall.sources.archive import Archive

ENTRY_KEY = ("race_id", "driver_id")
TEAM_ENTRY_KEY = ("race_id", "constructor_id")
SEASON_KEY = ("series_id", "race_year")
CALENDAR_COLUMNS = (*SEASON_KEY, "race_round", "race_date", "circuit_id")

# Race IDs are not chronological and serve only as tiebreakers. The two orderings differ when several
# series run concurrently, and for races with a null date, which sort last by date.
ORDER_BY_ROUND = ("race_year", "race_round", "race_id")
ORDER_BY_DATE = ("race_date", "race_id")

CAREER_TIMELINE_BY_ROUND = WindowOrdering(("driver_id",), ORDER_BY_ROUND)
CAREER_TIMELINE_BY_DATE = WindowOrdering(("driver_id",), ORDER_BY_DATE)

_OUTCOME_COLUMNS = ("result_id", "constructor_id", "grid", "position_order", "points")


def lap_totals(laps_df: DataFrame, *extra_group_cols: Column) -> DataFrame:
    """Aggregate laps by race, driver and any extra grouping columns. Duplicate laps are counted each time."""
    return laps_df.groupBy(*ENTRY_KEY, *extra_group_cols).agg(
        F.count("*").alias("lap_count"),
        F.count_if(F.col("lap_position") == 1).alias("laps_led"),
        F.min("lap_ms").alias("best_lap_ms"),
    )


def merge_lap_totals(totals_df: DataFrame) -> DataFrame:
    """Roll up finer-grained :func:`lap_totals` to one row per race and driver."""
    sum_exprs = (F.sum(name).alias(name) for name in ("lap_count", "laps_led"))
    return totals_df.groupBy(*ENTRY_KEY).agg(
        *sum_exprs, F.min("best_lap_ms").alias("best_lap_ms")
    )


def entry_outcomes() -> dict[str, Column]:
    """Derive ``is_win`` and ``places_gained`` from an entry's ``best_position``, ``grid`` and ``position_order``."""
    return {
        "is_win": to_indicator(F.col("best_position") == 1),
        "places_gained": F.when(
            F.col("grid") != 0, F.col("grid").cast("bigint") - F.col("position_order")
        ),
    }


class RaceFacts:
    """Archive tables aggregated to the grains that features need and joined to the race calendar.

    The calendar join drops races missing from the calendar, since they cannot be ordered. Pass
    ``precomputed_lap_totals`` to reuse existing :func:`lap_totals`.
    """

    def __init__(
        self, archive: Archive, precomputed_lap_totals: DataFrame | None = None
    ) -> None:
        self.archive = archive
        self._known_lap_totals = precomputed_lap_totals
        self._hot: dict[tuple[str, ...], HotGroups] = {}

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> RaceFacts:
        return cls(Archive(spark, data_dir))

    def dated(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Inner join to the race calendar, adding the season, round, date and circuit."""
        return df.join(
            self.archive["races"].select("race_id", *CALENDAR_COLUMNS, *extra_columns),
            "race_id",
        )

    def hot(self, table_name: str, *key_cols: str) -> HotGroups:
        """Return a source table's hot keys (cached), which include those of any table aggregated from it."""
        if (table_name, *key_cols) not in self._hot:
            self._hot[table_name, *key_cols] = find_hot_groups(
                self.archive[table_name], key_cols
            )
        return self._hot[table_name, *key_cols]

    def long_careers(self, table_name: str, competitor_col: str) -> HotGroups:
        """Like :meth:`hot`, for data with one row per race and competitor, where the calendar bounds group size."""
        return (
            self.hot(table_name, competitor_col) if self.hot("races") else NO_HOT_GROUPS
        )

    @cached_property
    def results(self) -> DataFrame:
        """All results, including multiple rows for the same race and driver."""
        columns = (*ENTRY_KEY, *_OUTCOME_COLUMNS, "finish_position", "status_text")
        return self.dated(self.archive["results"].select(*columns))

    @cached_property
    def entries(self) -> DataFrame:
        """One row per race and driver.

        ``total_points`` and ``best_position`` are aggregated over all of the driver's results in the
        race. The other columns come from the row with the lowest ``result_id``.
        """
        first_result_exprs = (
            F.min_by(name, "result_id").alias(name) for name in _OUTCOME_COLUMNS
        )
        agg_exprs = (
            F.sum("points").alias("total_points"),
            F.min("position_order").alias("best_position"),
        )
        return self.dated(
            self.archive["results"]
            .groupBy(*ENTRY_KEY)
            .agg(*first_result_exprs, *agg_exprs)
        )

    @cached_property
    def team_entries(self) -> DataFrame:
        """One row per race and constructor, with ``total_points`` and ``is_win`` aggregated over all its cars."""
        agg_exprs = (
            F.sum("points").alias("total_points"),
            F.max(to_indicator(F.col("position_order") == 1)).alias("is_win"),
        )
        return self.dated(
            self.archive["results"].groupBy(*TEAM_ENTRY_KEY).agg(*agg_exprs)
        )

    @cached_property
    def lap_totals(self) -> DataFrame:
        """The :func:`lap_totals` of the archive, without calendar columns."""
        return (
            lap_totals(self.archive["lap_times"])
            if self._known_lap_totals is None
            else self._known_lap_totals
        )

    @cached_property
    def car_laps(self) -> DataFrame:
        """Lap totals with calendar columns, one row per race and driver with lap data."""
        return self.dated(self.lap_totals)

    @cached_property
    def qualifiers(self) -> DataFrame:
        """The best ``quali_position`` and a ``has_qualified`` flag per race and driver, without calendar columns."""
        best_position = F.min("quali_position").alias("quali_position")
        return (
            self.archive["qualifying"]
            .groupBy(*ENTRY_KEY)
            .agg(best_position, F.lit(True).alias("has_qualified"))
        )

    @cached_property
    def leaders(self) -> DataFrame:
        """``laps_led`` per race and driver with at least one lap led. Other laps are filtered out at the scan."""
        lead_laps_df = self.archive["lap_times"].filter(F.col("lap_position") == 1)
        return lead_laps_df.groupBy(*ENTRY_KEY).agg(F.count("*").alias("laps_led"))

    @cached_property
    def car_stops(self) -> DataFrame:
        """``stop_count`` per race and driver with at least one pit stop."""
        return (
            self.archive["pit_stops"]
            .groupBy(*ENTRY_KEY)
            .agg(F.count("*").alias("stop_count"))
        )

    def entry_history(self, measures: Mapping[str, WindowMeasure]) -> DataFrame:
        """Compute window measures over each driver's races, returning one row per entry with its calendar columns.

        Measures can reference the columns of :attr:`entries` as well as ``is_win``, ``places_gained``,
        ``laps_led`` and ``stop_count``. All measures in a call share a single shuffle.
        """
        required_columns = get_input_columns(
            measures.values(), *ENTRY_KEY, *CALENDAR_COLUMNS
        )
        df = self.entries.withColumns(entry_outcomes())
        if "laps_led" in required_columns:
            df = attach(df, ENTRY_KEY, [self.leaders]).fillna({"laps_led": 0})
        if "stop_count" in required_columns:
            df = attach(df, ENTRY_KEY, [self.car_stops]).fillna({"stop_count": 0})
        history_df = add_history(
            df.select(*required_columns),
            measures,
            self.long_careers("results", "driver_id"),
        )
        return history_df.select(*ENTRY_KEY, *CALENDAR_COLUMNS, *measures)
