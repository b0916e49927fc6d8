"""Driver form features before each race, across all series. The current race is always excluded.

Race-level measures are passed to :meth:`RaceFacts.entry_history`, which computes any number of them
in a single pass. Measures over starts, results and qualifying sessions each have their own function for
that pass. ``fill`` is a feature's default value when there is no history; ``None`` leaves it null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.features.facts import (
    ORDER_BY_DATE,
    ORDER_BY_ROUND,
    CAREER_TIMELINE_BY_DATE,
    CAREER_TIMELINE_BY_ROUND,
    ENTRY_KEY,
    RaceFacts,
)
from pitwall.functions.status import FINISHED, dnf_unless_finished
from pitwall.operators.history import (
    WindowMeasure,
    WindowOrdering,
    add_history,
    preceding_rows,
)

FORM_RACES = 5
PLACES_GAINED_RACES = 10
GRID_DECIMALS = 2

_CAREER_TIMELINE_BY_RESULT = WindowOrdering(
    ("driver_id",), (*ORDER_BY_DATE, "result_id")
)


def laps_led(
    races: int = FORM_RACES, min_races: int = 1, fill: int | None = 0
) -> WindowMeasure:
    """Sum laps led over the previous races."""
    return (
        CAREER_TIMELINE_BY_ROUND.sum("laps_led", preceding_rows(races))
        .at_least(min_races)
        .or_else(fill)
    )


def points(
    races: int = FORM_RACES, min_races: int = 1, fill: int | None = 0
) -> WindowMeasure:
    """Sum points over the previous races."""
    return (
        CAREER_TIMELINE_BY_ROUND.sum("total_points", preceding_rows(races))
        .at_least(min_races)
        .or_else(fill)
    )


def pit_stop_mean() -> WindowMeasure:
    """Average the pit stop count over all earlier races, including those with no recorded stop."""
    return CAREER_TIMELINE_BY_ROUND.mean("stop_count", preceding_rows())


def places_gained(
    races: int = PLACES_GAINED_RACES, min_races: int = 1
) -> WindowMeasure:
    """Average the places gained from grid to finish over the previous races. The gain is null for pit-lane starts."""
    return CAREER_TIMELINE_BY_DATE.mean(
        "places_gained", preceding_rows(races)
    ).at_least(min_races)


def grid_mean(races: int = FORM_RACES, min_races: int = 1) -> WindowMeasure:
    """Average ``grid_place`` over the previous starts.

    Each car a driver is entered in counts as one start. A start with a null grid position occupies
    a row in the window frame but is excluded from the mean.
    """
    career_window = WindowOrdering(("driver_id",), (*ORDER_BY_ROUND, "constructor_id"))
    return career_window.mean("grid_place", preceding_rows(races)).at_least(min_races)


def grid_place(best_grid: Column) -> Column:
    """Return the grid position, or null for a pit-lane start."""
    return F.when(best_grid > 0, best_grid)


def result_measures(
    races: int = FORM_RACES, fill: int | None = 0
) -> dict[str, WindowMeasure]:
    """Return the career ``prior_dnf_rate`` and ``prior_points`` measures over earlier result rows, ordered by date.

    ``prior_points`` covers the last ``races`` rows and should only be read through :func:`prior_points_after_warmup`.
    """
    return {
        "earlier_rows": _CAREER_TIMELINE_BY_RESULT.count("is_dnf", preceding_rows()),
        "prior_points": _CAREER_TIMELINE_BY_RESULT.sum("points", preceding_rows(races)),
        "prior_dnf_rate": _CAREER_TIMELINE_BY_RESULT.mean(
            "is_dnf", preceding_rows()
        ).or_else(fill),
    }


def prior_points_after_warmup(races: int = FORM_RACES, fill: int | None = 0) -> Column:
    """Return ``prior_points`` if the driver has more than ``races`` earlier rows, otherwise ``fill``."""
    return F.when(F.col("earlier_rows") > races, F.col("prior_points")).otherwise(fill)


def qualifying_mean(races: int = FORM_RACES, min_races: int = 1) -> WindowMeasure:
    """Average the qualifying position over the previous sessions."""
    return CAREER_TIMELINE_BY_DATE.mean(
        "quali_position", preceding_rows(races)
    ).at_least(min_races)


def compute_grid_form(
    facts: RaceFacts, races: int = FORM_RACES, min_races: int = 1
) -> DataFrame:
    """Compute ``prior_grid_mean`` per entry as the :func:`grid_mean` of its first start, which covers only earlier races."""
    grouped_starts = facts.results.groupBy(
        "driver_id", *ORDER_BY_ROUND, "constructor_id"
    )
    starts = grouped_starts.agg(grid_place(F.min("grid")).alias("grid_place"))

    def select_first_start(history: DataFrame) -> DataFrame:
        first_mean = F.min_by("mean", "constructor_id")
        return history.groupBy(*ENTRY_KEY).agg(
            F.bround(first_mean, GRID_DECIMALS).alias("prior_grid_mean")
        )

    hot_drivers = facts.hot("results", "driver_id")
    return add_history(
        starts,
        {"mean": grid_mean(races, min_races)},
        hot_drivers,
        then=select_first_start,
    )


def compute_result_form(
    facts: RaceFacts,
    races: int = FORM_RACES,
    min_races: int = 1,
    finished: str = FINISHED,
    fill: int | None = 0,
) -> DataFrame:
    """Compute the :func:`result_measures` per entry, plus ``recent_dnf_rate`` over the last ``races`` rows.

    The output also includes the race's year, round and ``total_points``.
    """
    is_dnf = dnf_unless_finished("status_text", finished).alias("is_dnf")
    results = facts.results.select(
        "result_id", "driver_id", *ORDER_BY_ROUND, "race_date", "points", is_dnf
    )
    recent_dnf_rate = _CAREER_TIMELINE_BY_RESULT.mean(
        "is_dnf", preceding_rows(races)
    ).at_least(min_races)
    measures = {**result_measures(races, fill), "recent_dnf_rate": recent_dnf_rate}

    def aggregate_by_entry(history: DataFrame) -> DataFrame:
        """Take the measures from each entry's first row, the only one whose window excludes the current race."""
        first_values = (
            F.min_by(name, "result_id").alias(name)
            for name in (*measures, "race_year", "race_round")
        )
        return history.groupBy(*ENTRY_KEY).agg(
            F.sum("points").alias("total_points"), *first_values
        )

    form = add_history(
        results, measures, facts.hot("results", "driver_id"), then=aggregate_by_entry
    )
    return form.withColumn("prior_points", prior_points_after_warmup(races, fill)).drop(
        "earlier_rows"
    )


def qualifying_form(
    facts: RaceFacts, races: int = FORM_RACES, min_races: int = 1
) -> DataFrame:
    """Compute ``prior_quali_mean`` per race and driver with a qualifying result."""
    measures = {"prior_quali_mean": qualifying_mean(races, min_races)}
    hot_drivers = facts.long_careers("qualifying", "driver_id")
    return add_history(facts.dated(facts.qualifiers), measures, hot_drivers).select(
        *ENTRY_KEY, *measures
    )
