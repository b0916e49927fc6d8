"""Per-car trajectories built from the timing service's position feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.features.timing_feed import lap_bounds
from pitwall.operators.history import WindowOrdering, add_history, trailing_rows
from pitwall.operators.hot_groups import find_hot_groups
from pitwall.operators.intervals import interval_join
from pitwall.session import run_concurrently
from pitwall.sources.responses import get_effective_records, get_latest_records
from pitwall.sources.storage import stage

_CAR_KEY = ("session_key", "driver_number")
_POSITION_COLUMNS = (*_CAR_KEY, "measured_at", "x", "y", "z")
_TRACE_TIMELINE = WindowOrdering(_CAR_KEY, ("measured_at",))


def build_car_traces(responses: DataFrame) -> DataFrame:
    """Return one row per car and timestamp with position, step distance, speed, cumulative distance and lap number.

    Distances are measured in the x-y plane, in the feed's units. If laps overlap, the highest lap number is used.
    """
    locations = (
        get_effective_records(responses, "location")
        .dropna(subset=["x", "y"])
        .withColumnRenamed("date", "measured_at")
    )
    laps = get_effective_records(responses, "laps").withColumns(
        dict(zip(("start", "end"), lap_bounds()))
    )
    feeds = (
        get_latest_records(locations, [*_CAR_KEY, "measured_at"]).select(
            *_POSITION_COLUMNS
        ),
        laps.groupBy(*_CAR_KEY, "start", "end").agg(
            F.max("lap_number").alias("lap_number")
        ),
    )
    positions, laps = run_concurrently(
        responses.sparkSession, partial(stage, label="feed"), feeds
    )
    lap_matches = interval_join(positions, F.unix_micros("measured_at"), laps, _CAR_KEY)
    positions_with_lap = lap_matches.groupBy(*_POSITION_COLUMNS).agg(
        F.max("lap_number").alias("lap_number")
    )

    hot_cars = find_hot_groups(positions, _CAR_KEY)
    lagged = add_history(
        positions_with_lap,
        {
            f"last_{name}": _TRACE_TIMELINE.lag(name)
            for name in ("measured_at", "x", "y")
        },
        hot_cars,
    )
    step_distance = F.hypot(F.col("x") - F.col("last_x"), F.col("y") - F.col("last_y"))
    elapsed_seconds = (
        F.unix_micros("measured_at") - F.unix_micros("last_measured_at")
    ) / 1e6
    steps = lagged.withColumns(
        {"step_distance": step_distance, "speed": step_distance / elapsed_seconds}
    )
    traces = add_history(
        steps,
        {
            "total_distance": _TRACE_TIMELINE.sum(
                "step_distance", trailing_rows()
            ).or_else(0)
        },
        hot_cars,
    )
    return traces.select(
        *_POSITION_COLUMNS, "step_distance", "speed", "total_distance", "lap_number"
    )
