"""Championship positions before each race, derived from results or from official standings."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.features.facts import (
    ORDER_BY_DATE,
    ORDER_BY_ROUND,
    ENTRY_KEY,
    SEASON_KEY,
    TEAM_ENTRY_KEY,
    RaceFacts,
)
from pitwall.functions.numeric import to_indicator
from pitwall.operators.history import (
    LOWER_VALUES,
    WindowMeasure,
    WindowOrdering,
    add_history,
    preceding_rows,
)
from pitwall.operators.hot_groups import HotGroups
from pitwall.operators.imputation import fill_nulls
from pitwall.operators.keyed import lookup

TOP_POSITIONS = 3

# Compare totals at this precision so that floating-point summation order cannot break a tie.
_POINT_DECIMALS = 6


class Championship(NamedTuple):
    """The competitor key column, standings table and dimension table of the driver or team championship."""

    name: str
    competitor: str
    standings: str
    listing: str


DRIVERS = Championship("driver", "driver_id", "driver_standings", "drivers")
TEAMS = Championship("team", "constructor_id", "constructor_standings", "constructors")


def driver_points_before() -> WindowMeasure:
    """Sum a driver's ``points`` over the season's earlier races, ordered by date."""
    return (
        WindowOrdering(("driver_id", *SEASON_KEY), ORDER_BY_DATE)
        .sum("points", preceding_rows())
        .or_else(0)
    )


def team_points_before() -> WindowMeasure:
    """Sum a team's ``total_points`` over the season's earlier rounds; null in its first round of the season."""
    return WindowOrdering(("constructor_id", *SEASON_KEY), ("race_round",)).sum(
        "total_points", LOWER_VALUES
    )


def round_points(points_col: str) -> Column:
    """Round a points total for use with :func:`rank_within_race`."""
    return F.round(points_col, _POINT_DECIMALS)


def rank_within_race(score_col: str) -> WindowMeasure:
    """Rank the rows of each race by ``score_col``, descending."""
    return WindowOrdering(("race_id",), (score_col,), descending=True).rank()


def is_top_three() -> Column:
    return to_indicator(F.col("standings_position").between(1, TOP_POSITIONS))


def standing_measures(
    championship: Championship, order_by: tuple[str, ...] = ORDER_BY_DATE
) -> dict[str, WindowMeasure]:
    """Return measures over official standings: the count of prior ``is_top_three`` rows and the season's previous position."""
    career_window = WindowOrdering((championship.competitor,), order_by)
    season_window = WindowOrdering((championship.competitor, *SEASON_KEY), order_by)
    return {
        f"{championship.name}_top_three_standings": career_window.sum(
            "is_top_three", preceding_rows()
        ),
        f"{championship.name}_previous_standing": season_window.lag(
            "standings_position"
        ),
    }


def get_official_standings(facts: RaceFacts, championship: Championship) -> DataFrame:
    """Return the championship's standings rows with non-null ``standings_points``."""
    return facts.archive[championship.standings].dropna(subset="standings_points")


def compute_driver_ranks(facts: RaceFacts) -> DataFrame:
    """Rank the drivers in each race by points scored earlier in the season.

    ``points_before`` and ``driver_rank_before`` are ordered by race date and use each entry's first result row.
    ``returning_rank`` is ordered by round, uses all rows and is 0 in a driver's first round of the season.
    """
    measures = {
        "points_before": driver_points_before(),
        "returning_points": WindowOrdering(
            ("driver_id", *SEASON_KEY), ("race_round",)
        ).sum("total_points", LOWER_VALUES),
    }
    history = add_history(facts.entries, measures, facts.hot("races", *SEASON_KEY))
    return _compute_ranks(
        history, ENTRY_KEY, "driver_rank_before", facts.hot("results", "race_id")
    )


def compute_team_ranks(facts: RaceFacts) -> DataFrame:
    """Rank the constructors in each race by points from the season's earlier rounds.

    In a team's first round of the season, ``team_rank_before`` assumes 0 points and ``returning_rank`` is 0.
    """
    measures = {
        "points_before": team_points_before().or_else(0),
        "returning_points": team_points_before(),
    }
    history = add_history(facts.team_entries, measures, facts.hot("races", *SEASON_KEY))
    return _compute_ranks(
        history, TEAM_ENTRY_KEY, "team_rank_before", facts.hot("results", "race_id")
    )


def build_standings_history(facts: RaceFacts, championship: Championship) -> DataFrame:
    """Return the official standings with competitor names, ``top_three_before`` and ``rank_before_race``."""
    competitors = facts.archive[championship.listing]
    history = _compute_standing_measures(
        facts, championship, ORDER_BY_ROUND, "race_name"
    )
    top_three_col, previous_standing_col = standing_measures(championship)
    hot_competitors = facts.long_careers(
        championship.standings, championship.competitor
    )
    return lookup(
        history,
        competitors,
        [championship.competitor],
        hot_competitors,
        spread_by="race_id",
    ).select(
        "race_id",
        championship.competitor,
        "race_year",
        "race_round",
        "race_name",
        *competitors.drop(championship.competitor).columns,
        "standings_points",
        F.coalesce(top_three_col, F.lit(0)).alias("top_three_before"),
        F.col(previous_standing_col).alias("rank_before_race"),
    )


def with_official_standing(
    entries: DataFrame,
    facts: RaceFacts,
    championship: Championship,
    fill: int | None = 0,
) -> DataFrame:
    """Add the :func:`standing_measures` columns, replacing nulls with ``fill``."""
    join_key = ["race_id", championship.competitor]
    measures = standing_measures(championship)
    standings = _compute_standing_measures(facts, championship, ORDER_BY_DATE).select(
        *join_key, *measures
    )
    return fill_nulls(
        entries.join(standings, join_key, "left"), dict.fromkeys(measures, fill)
    )


def _compute_ranks(
    totals: DataFrame, key: tuple[str, ...], rank_col: str, hot_groups: HotGroups
) -> DataFrame:
    scores = (
        round_points("points_before").alias("score"),
        round_points("returning_points").alias("returning_score"),
    )
    scored = totals.select(*key, "points_before", *scores)
    rank_measures = {
        rank_col: rank_within_race("score"),
        "returning_rank": rank_within_race("returning_score"),
    }
    returning_rank = F.when(F.col("returning_score").isNull(), 0).otherwise(
        F.col("returning_rank")
    )
    return add_history(scored, rank_measures, hot_groups).select(
        *key,
        "points_before",
        F.col(rank_col).cast("int"),
        returning_rank.cast("int").alias("returning_rank"),
    )


def _compute_standing_measures(
    facts: RaceFacts,
    championship: Championship,
    order_by: tuple[str, ...],
    *race_columns: str,
) -> DataFrame:
    standings = facts.dated(
        get_official_standings(facts, championship), *race_columns
    ).withColumn("is_top_three", is_top_three())
    return add_history(
        standings,
        standing_measures(championship, order_by),
        facts.long_careers(championship.standings, championship.competitor),
    )
