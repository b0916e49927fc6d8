"""Lap-level metrics computed from lap times, the largest table in the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.features.facts import ENTRY_KEY
from pitwall.functions.numeric import clip_upper
from pitwall.operators.history import WindowOrdering, add_history, trailing_rows
from pitwall.operators.hot_groups import find_hot_groups
from pitwall.operators.imputation import compute_approximate_medians

PACE_LAPS = 5

# Upper bound for a racing lap. Longer times come from race stoppages.
MAX_LAP_MS = 200_000


def compute_rolling_pace(
    lap_times_df: DataFrame, window_size: int = PACE_LAPS
) -> DataFrame:
    """Compute the rolling sum, mean and minimum of each car's recorded lap times, after deduplicating laps."""
    df = lap_times_df.select(*ENTRY_KEY, "lap", "lap_ms")
    window = WindowOrdering(ENTRY_KEY, ("lap",))
    frame = trailing_rows(window_size)
    hot_keys = find_hot_groups(df, ENTRY_KEY)
    if hot_keys:
        # A hot key may consist mostly of duplicates, which must be removed before the window shuffle.
        deduplicated_df = df.distinct()
    else:
        # Duplicates are adjacent once sorted, so deduplication can reuse the window's shuffle and sort.
        lagged_df = add_history(df, {"previous_lap": window.lag("lap")}, hot_keys)
        deduplicated_df = lagged_df.filter(
            ~F.col("lap").eqNullSafe(F.col("previous_lap"))
        ).drop("previous_lap")
    measures = {
        f"last{window_size}_sum_ms": window.sum("lap_ms", frame),
        f"last{window_size}_mean_ms": window.mean("lap_ms", frame),
        f"last{window_size}_min_ms": window.min("lap_ms", frame),
    }
    return add_history(deduplicated_df, measures, hot_keys).drop("lap_ms")


def clean_lap_times(lap_times_df: DataFrame) -> DataFrame:
    """Return every lap with ``clean_ms``, imputing null times with the approximate median and capping slow laps."""
    median_ms = compute_approximate_medians(lap_times_df, ["lap_ms"])["lap_ms"]
    return lap_times_df.select(
        *ENTRY_KEY,
        "lap",
        F.col("lap_ms").isNull().alias("was_filled"),
        clip_upper(F.coalesce("lap_ms", F.lit(median_ms)), MAX_LAP_MS).alias(
            "clean_ms"
        ),
    )
