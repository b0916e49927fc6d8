"""Standalone jobs for individual constructor history features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.features import championship, circuit_records, constructor_form
from pitwall.features.circuit_records import RECENT_YEARS
from pitwall.features.facts import TEAM_ENTRY_KEY, RaceFacts

__all__ = [
    "circuit_prior_team_wins",
    "circuit_prior_team_wins_by_car",
    "circuit_team_wins_prior_years",
    "team_form_by_race",
    "team_rank_before_race",
    "team_standings_history",
]


def team_rank_before_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the constructors in each race by points scored earlier in the season."""
    return championship.compute_team_ranks(RaceFacts.read(spark, data_dir))


def circuit_prior_team_wins(
    spark: SparkSession, data_dir: str, fill: int | None = 0
) -> DataFrame:
    """Count each constructor's prior wins at the circuit for every race."""
    return circuit_records.compute_prior_team_wins(
        RaceFacts.read(spark, data_dir), fill
    ).drop("race_year")


def circuit_prior_team_wins_by_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a constructor's prior circuit wins at car level, including team-mates. Not suitable for forecasting."""
    return circuit_records.compute_prior_team_wins_by_car(
        RaceFacts.read(spark, data_dir)
    )


def circuit_team_wins_prior_years(
    spark: SparkSession,
    data_dir: str,
    years: int = RECENT_YEARS,
    min_years: int = 1,
    fill: int | None = 0,
) -> DataFrame:
    """Count each constructor's wins at a circuit over its previous winning years and previous years raced."""
    facts = RaceFacts.read(spark, data_dir)
    team_entries = facts.entries.select(
        *TEAM_ENTRY_KEY, "circuit_id", "race_year"
    ).distinct()
    wins_df = circuit_records.with_recent_team_wins(
        team_entries, facts.entries, facts, years, min_years, fill
    )
    return wins_df.select(*TEAM_ENTRY_KEY, "team_circuit_wins_3y", "raced_years_wins")


def team_standings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return constructor standings per race, with previous rank, top-three count and names."""
    return championship.build_standings_history(
        RaceFacts.read(spark, data_dir), championship.TEAMS
    )


def team_form_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's points form and circuit history at race level rather than car level."""
    return constructor_form.form_by_race(RaceFacts.read(spark, data_dir))
