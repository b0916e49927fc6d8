"""Forecasts of the final standings in the current driver and team championships."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.features.championship import DRIVERS, TEAMS, get_official_standings
from pitwall.features.facts import SEASON_KEY, RaceFacts
from pitwall.models import least_squares
from pitwall.operators import profiling
from pitwall.operators.history import (
    WHOLE_GROUP,
    WindowOrdering,
    add_history,
    trailing_rows,
)
from pitwall.sources.csv_files import save_csv
from pitwall.sources.reports import save_and_describe
from pitwall.sources.storage import resolve_output_folder, stage

__all__ = ["championship_forecast"]

_COMPETITOR_KEY = ("championship", "series_id", "competitor_id")
_STANDING_COLUMNS = (
    "race_year",
    "race_id",
    "races_done",
    "races_left",
    "standings_points",
)


def championship_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the final points and ranks of the latest year's championships and save them as CSV.

    Separate least-squares models for drivers and teams, fitted on earlier years' standings, predict the
    remaining points. The predicted gain is floored at zero, and is zero with no races left or no training data.
    """
    facts = RaceFacts.read(spark, data_dir)
    latest_year = facts.archive["races"].agg(F.max("race_year")).first()[0]
    standings = stage(_standings_with_outcome(facts), "standings")
    points = F.col("standings_points")

    # Exclude negative gains from training: they come from data entry errors or penalties, which are unpredictable.
    gain = F.col("last.standings_points") - points
    has_races_left = F.col("races_left") > 0
    train_df = standings.filter(
        (F.col("race_year") < F.lit(latest_year)) & has_races_left & (gain >= 0)
    )
    expected_gain = F.lit(0.0)
    for name, gram_matrix in least_squares.compute_gram_matrices(
        train_df, [*_inputs(), gain], by=F.col("championship")
    ).items():
        fitted_gain = sum(
            float(weight) * feature
            for weight, feature in zip(
                least_squares.solve_normal_equations(gram_matrix),
                [F.lit(1), *_inputs()],
            )
        )
        expected_gain = F.when(
            (F.col("championship") == name) & has_races_left, fitted_gain
        ).otherwise(expected_gain)

    current_standings = standings.filter(
        (F.col("race_year") == F.lit(latest_year))
        & (F.col("races_done") == F.col("last.races_done"))
    )
    predicted_points = (points + F.greatest(expected_gain, F.lit(0.0))).alias(
        "predicted_points"
    )
    forecast = current_standings.select(
        *_COMPETITOR_KEY, *_STANDING_COLUMNS, predicted_points
    ).withColumn("behind", -F.col("predicted_points"))
    rank = WindowOrdering(
        ("championship", "series_id"), ("behind", "competitor_id")
    ).rank()
    ranked_df = add_history(forecast, {"predicted_rank": rank}).drop("behind")
    table = ranked_df.withColumn("predicted_rank", F.col("predicted_rank").cast("int"))
    return save_and_describe(
        table,
        f"{resolve_output_folder(spark, output_dir)}/championship_forecast",
        save_csv,
    )


def _inputs() -> list[Column]:
    """Return the features: races left, their projected points at the current rate, and a decaying shrinkage term."""
    projected_gain = (
        F.col("standings_points") * F.col("races_left") / F.col("races_done")
    )
    return [F.col("races_left"), projected_gain, projected_gain / F.col("races_done")]


def _standings_with_outcome(facts: RaceFacts) -> DataFrame:
    """Return all standings with season progress and, in ``last``, the competitor's latest standing that season."""
    season_window = WindowOrdering(SEASON_KEY, ("race_round", "race_id"))
    race_counts = {
        "done": season_window.count("race_id", trailing_rows()),
        "total": season_window.count("race_id", WHOLE_GROUP),
    }
    calendar = add_history(
        facts.archive["races"], race_counts, facts.hot("races", *SEASON_KEY)
    ).select(
        "race_id",
        *SEASON_KEY,
        F.col("done").cast("int").alias("races_done"),
        (F.col("total") - F.col("done")).cast("int").alias("races_left"),
    )
    tables = {
        championship.name: get_official_standings(facts, championship).select(
            "race_id",
            F.col(championship.competitor).alias("competitor_id"),
            "standings_points",
        )
        for championship in (DRIVERS, TEAMS)
    }
    standings = profiling.union_with_label(tables, "championship").join(
        calendar, "race_id"
    )
    last_standing = WindowOrdering(
        (*_COMPETITOR_KEY, "race_year"), ("races_done",)
    ).max("standing", WHOLE_GROUP)
    standings_with_struct = standings.withColumn(
        "standing", F.struct("races_done", "standings_points")
    )
    return add_history(
        standings_with_struct, {"last": last_standing}, facts.hot("races", *SEASON_KEY)
    ).drop("standing")
