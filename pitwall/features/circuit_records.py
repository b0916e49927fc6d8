"""Driver and team performance at a circuit before each race there, across all series.

``fill`` is a feature's default value when there is no history; ``None`` leaves it null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.features.facts import (
    ORDER_BY_DATE,
    ORDER_BY_ROUND,
    ENTRY_KEY,
    TEAM_ENTRY_KEY,
    RaceFacts,
)
from pitwall.operators.history import (
    WindowMeasure,
    WindowOrdering,
    add_history,
    preceding_rows,
)
from pitwall.operators.hot_groups import NO_HOT_GROUPS
from pitwall.operators.imputation import fill_nulls
from pitwall.operators.keyed import lookup

RECENT_YEARS = 3

DRIVER_CIRCUIT_KEY = ("driver_id", "circuit_id")
TEAM_CIRCUIT_KEY = ("constructor_id", "circuit_id")

_DRIVER_YEAR_KEY = (*DRIVER_CIRCUIT_KEY, "race_year")
_TEAM_YEAR_KEY = (*TEAM_CIRCUIT_KEY, "race_year")
_DRIVER_YEAR_TIMELINE = WindowOrdering(DRIVER_CIRCUIT_KEY, ("race_year",))


def driver_circuit_measures(fill: int | None = 0) -> dict[str, WindowMeasure]:
    """Return the ``circuit_wins`` and ``circuit_starts`` measures over earlier races, for ``RaceFacts.entry_history``."""
    return {
        "circuit_wins": WindowOrdering(DRIVER_CIRCUIT_KEY, ORDER_BY_ROUND)
        .sum("is_win", preceding_rows())
        .or_else(fill),
        "circuit_starts": WindowOrdering(DRIVER_CIRCUIT_KEY, ORDER_BY_DATE).count(
            "race_id", preceding_rows()
        ),
    }


def best_lap_measure() -> WindowMeasure:
    """Return a measure of the driver's best lap time in earlier races at the circuit."""
    return WindowOrdering(DRIVER_CIRCUIT_KEY, ORDER_BY_ROUND).min(
        "best_lap_ms", preceding_rows()
    )


def team_wins_measure(fill: int | None = 0) -> WindowMeasure:
    """Count a team's earlier wins at the circuit. Counting per race rather than per car avoids leaking a teammate's win."""
    return (
        WindowOrdering(TEAM_CIRCUIT_KEY, ORDER_BY_DATE)
        .sum("is_win", preceding_rows())
        .or_else(fill)
    )


def compute_prior_best_lap(facts: RaceFacts) -> DataFrame:
    """Compute ``circuit_best_lap_ms`` over earlier races at the circuit, per race and driver with a timed lap."""
    timed_entries = facts.car_laps.filter(F.col("best_lap_ms").isNotNull())
    history = add_history(
        timed_entries,
        {"circuit_best_lap_ms": best_lap_measure()},
        facts.long_careers("lap_times", "driver_id"),
    )
    return history.select(*ENTRY_KEY, "circuit_id", "circuit_best_lap_ms")


def compute_prior_team_wins(facts: RaceFacts, fill: int | None = 0) -> DataFrame:
    """Compute ``team_circuit_wins`` over earlier races, per race and constructor."""
    hot_teams = facts.long_careers("results", "constructor_id")
    history = add_history(
        facts.team_entries, {"team_circuit_wins": team_wins_measure(fill)}, hot_teams
    )
    return history.select(
        *TEAM_ENTRY_KEY, "circuit_id", "race_year", "team_circuit_wins"
    )


def compute_prior_team_wins_by_car(facts: RaceFacts) -> DataFrame:
    """Compute ``cars_in_winning_races``: the team's earlier car entries at the circuit in races it won.

    A win counts once per car, and a teammate with a lower id counts as earlier. This leaks the
    current race's outcome, so use :func:`compute_prior_team_wins` for forecasting.
    """
    hot_teams = facts.hot("results", "constructor_id")
    cars = facts.archive["results"].select(*ENTRY_KEY, "constructor_id").distinct()
    car_entries = lookup(
        cars,
        facts.team_entries,
        TEAM_ENTRY_KEY,
        facts.hot("results", *TEAM_ENTRY_KEY),
        "driver_id",
        "inner",
    )
    prior_wins = (
        WindowOrdering(TEAM_CIRCUIT_KEY, (*ORDER_BY_DATE, "driver_id"))
        .sum("is_win", preceding_rows())
        .or_else(0)
    )
    history = add_history(car_entries, {"cars_in_winning_races": prior_wins}, hot_teams)
    return history.select(*cars.columns, "circuit_id", "cars_in_winning_races")


def with_recent_circuit_totals(
    entries: DataFrame,
    history: DataFrame,
    facts: RaceFacts,
    years: int = RECENT_YEARS,
    min_years: int = 1,
    fill: int | None = 0,
) -> DataFrame:
    """Add ``circuit_points_3y`` if ``history`` has ``points``, and ``circuit_laps_led_3y`` if it has ``laps_led``.

    Each is a sum over the driver's previous years at the circuit that have non-null values. It falls
    back to ``fill`` if the current race's year has none.
    """
    value_columns = [name for name in ("laps_led", "points") if name in history.columns]
    yearly_totals = history.groupBy(*_DRIVER_YEAR_KEY).agg(
        *(F.sum(name).alias(name) for name in value_columns)
    )
    measures = {
        f"circuit_{name}_3y": _DRIVER_YEAR_TIMELINE.sum(name, preceding_rows(years))
        .at_least(min_years)
        .among(f"has_{name}")
        for name in value_columns
    }
    recent_totals = _add_yearly_history(
        yearly_totals.withColumns(
            {f"has_{name}": F.isnotnull(name) for name in value_columns}
        ),
        measures,
    )
    hot_drivers = facts.long_careers("results", "driver_id")
    joined = lookup(
        entries,
        recent_totals.select(*_DRIVER_YEAR_KEY, *measures),
        _DRIVER_YEAR_KEY,
        hot_drivers,
        spread_by="race_id",
    )
    return fill_nulls(joined, dict.fromkeys(measures, fill))


def with_recent_team_wins(
    df: DataFrame,
    entries: DataFrame,
    facts: RaceFacts,
    years: int = RECENT_YEARS,
    min_years: int = 1,
    fill: int | None = 0,
    won: str | None = None,
) -> DataFrame:
    """Add two counts of the team's wins at the circuit in previous years, computed from ``entries``.

    ``raced_years_wins`` covers the previous years the team raced there. ``team_circuit_wins_3y`` covers
    the previous years with a win and falls back to ``fill`` unless the current year also has one, so it
    leaks that year's outcome and must not be used for forecasting. If ``entries`` is pre-aggregated, pass
    the name of its win count column as ``won``.
    """
    win_count = F.sum(won) if won else F.count_if(F.col("position_order") == 1)
    yearly_wins = (
        entries.groupBy(*_TEAM_YEAR_KEY)
        .agg(win_count.alias("wins"))
        .withColumn("is_winning_year", F.col("wins") > 0)
    )
    prior_wins = (
        WindowOrdering(TEAM_CIRCUIT_KEY, ("race_year",))
        .sum("wins", preceding_rows(years))
        .at_least(min_years)
    )
    measures = {
        "team_circuit_wins_3y": prior_wins.among("is_winning_year"),
        "raced_years_wins": prior_wins,
    }
    history = _add_yearly_history(yearly_wins, measures).select(
        *_TEAM_YEAR_KEY, *measures
    )
    joined = lookup(
        df,
        history,
        _TEAM_YEAR_KEY,
        facts.long_careers("results", "constructor_id"),
        "race_id",
    )
    return fill_nulls(joined, dict.fromkeys(measures, fill))


def with_prior_year_totals(
    results: DataFrame, history: DataFrame, facts: RaceFacts
) -> DataFrame:
    """Add the driver's wins, starts, laps and laps led at the circuit over all earlier years.

    ``history`` contains results and lap totals, either on the same rows or on separate rows. Duplicate
    rows are all counted. Lap totals are 0 until the driver has a result there in an earlier year.
    """
    aggregations = {
        "wins": F.count_if(F.col("finish_position") == "1"),
        "starts": F.count("result_id"),
        "laps": F.sum("lap_count"),
        "laps_led": F.sum("laps_led"),
    }
    yearly_totals = history.groupBy(*_DRIVER_YEAR_KEY).agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregations.items())
    )
    measures = {
        f"circuit_{name}_before": _DRIVER_YEAR_TIMELINE.sum(
            name, preceding_rows()
        ).or_else(0)
        for name in aggregations
    }
    has_prior_start = F.col("circuit_starts_before") > 0
    prior_totals = _add_yearly_history(yearly_totals, measures).select(
        *_DRIVER_YEAR_KEY,
        *(
            F.when(has_prior_start, F.col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )
    return lookup(
        results,
        prior_totals,
        _DRIVER_YEAR_KEY,
        facts.hot("results", "driver_id"),
        spread_by="result_id",
    )


def _add_yearly_history(
    yearly_totals: DataFrame, measures: dict[str, WindowMeasure]
) -> DataFrame:
    """Add window measures without skew handling, since partitions with one row per year are always small."""
    return add_history(yearly_totals, measures, NO_HOT_GROUPS)
