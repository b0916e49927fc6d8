"""The driver-race training table: names, 21 history features and the final position.

The sources are combined once, at the grain of results, and meet the calendar once. The features
then fall into three families by the rows they depend on, and each family is one shuffle: a driver's
own history, a team's own history, and the rest of the field in the same season. A refresh relies on
the same families to recompute only what new rows can reach.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.features import championship, circuit_records, driver_form
from pitwall.features.championship import DRIVERS, TEAMS, Championship
from pitwall.features.entry_rows import IS_ENTRY, IS_RESULT, IS_START, entry_rows
from pitwall.features.facts import (
    CALENDAR_COLUMNS,
    ENTRY_KEY,
    TEAM_ENTRY_KEY,
    RaceFacts,
    entry_outcomes,
)
from pitwall.functions.numeric import to_indicator
from pitwall.functions.status import dnf_unless_finished
from pitwall.operators.history import (
    WHOLE_GROUP,
    WindowMeasure,
    WindowOrdering,
    add_history,
    detect_window_skew,
)
from pitwall.operators.imputation import fill_nulls
from pitwall.operators.keyed import lookup
from pitwall.session import run_concurrently
from pitwall.sources.schemas import column_names
from pitwall.sources.storage import stage

IDENTIFIER_SCHEMA = """
    result_id bigint, race_id bigint, race_year int, race_round int, circuit_id bigint,
    circuit_name string, circuit_country string, driver_id bigint, forename string,
    surname string, constructor_id bigint, constructor_name string, car_number string"""
FEATURE_SCHEMA = """
    prior_grid_mean double, prior_laps_led bigint, prior_points double,
    circuit_best_lap_ms bigint, circuit_wins bigint, team_circuit_wins bigint,
    prior_quali_mean double, prior_dnf_rate double, circuit_starts bigint,
    completion_ratio double, prior_pit_stop_mean double, prior_places_gained double,
    team_rank_before int, driver_rank_before int, driver_top_three_standings bigint,
    team_top_three_standings bigint, driver_previous_standing int, team_previous_standing int,
    circuit_laps_led_3y bigint, circuit_points_3y double, team_circuit_wins_3y bigint"""
LABEL = "final_position"
SCHEMA = f"{IDENTIFIER_SCHEMA}, {FEATURE_SCHEMA}, {LABEL} int"

IDENTIFIERS = column_names(IDENTIFIER_SCHEMA)
FEATURES = column_names(FEATURE_SCHEMA)
COLUMNS = column_names(SCHEMA)

# Features that give away how the race, or the year at its circuit, turned out.
POST_RACE_FEATURES = ("completion_ratio", "team_circuit_wins_3y")
PRE_RACE_FEATURES = tuple(name for name in FEATURES if name not in POST_RACE_FEATURES)

# The three families.
TEAM_FEATURES = (
    "team_circuit_wins",
    "team_top_three_standings",
    "team_previous_standing",
    "team_circuit_wins_3y",
)
FIELD_FEATURES = ("completion_ratio", "team_rank_before", "driver_rank_before")
DRIVER_FEATURES = tuple(
    name for name in FEATURES if name not in (*TEAM_FEATURES, *FIELD_FEATURES)
)

# The features that take a fill value where there is no history. The others are null there, or cannot lack it.
FILLED_FEATURES = (
    "prior_laps_led",
    "prior_points",
    "prior_dnf_rate",
    "circuit_wins",
    "circuit_laps_led_3y",
    "circuit_points_3y",
    "driver_top_three_standings",
    "driver_previous_standing",
    *TEAM_FEATURES,
)

# What the table takes from the first-entered results row of a race and driver, and from the calendar.
RESULT_COLUMNS = ("result_id", "constructor_id", "car_number", "position_order")
RACE_COLUMNS = (*CALENDAR_COLUMNS, "circuit_name", "circuit_country")


def _filter_measures(
    mark: str, measures: dict[str, WindowMeasure]
) -> dict[str, WindowMeasure]:
    return {name: measure.among(mark) for name, measure in measures.items()}


# The histories over :func:`driver_inputs` and :func:`team_inputs`.
MEASURES = {
    DRIVERS: {
        "prior_laps_led": driver_form.laps_led(fill=None).among(IS_ENTRY),
        "prior_pit_stop_mean": driver_form.pit_stop_mean().among(IS_ENTRY),
        "prior_places_gained": driver_form.places_gained().among(IS_ENTRY),
        "points_before": championship.driver_points_before().among(IS_ENTRY),
        **_filter_measures(
            IS_ENTRY, circuit_records.driver_circuit_measures(fill=None)
        ),
        **_filter_measures(IS_RESULT, driver_form.result_measures(fill=None)),
        **_filter_measures("has_standing", championship.standing_measures(DRIVERS)),
        "grid_mean": driver_form.grid_mean().among(IS_START),
        "prior_quali_mean": driver_form.qualifying_mean().among("has_qualified"),
        "circuit_best_lap_ms": circuit_records.best_lap_measure().among("is_timed"),
    },
    TEAMS: {
        "team_circuit_wins": circuit_records.team_wins_measure(fill=None).among(
            "has_raced"
        ),
        "team_points": championship.team_points_before().or_else(0),
        **_filter_measures("has_standing", championship.standing_measures(TEAMS)),
    },
}


def build(facts: RaceFacts, fill: int | None = 0) -> DataFrame:
    """One row per race and driver in the results, identifiers first and the label last.

    ``fill`` stands in the :data:`FILLED_FEATURES` where there is no history; ``None`` leaves them null.
    A race that the calendar lacks has no place in time, so it has no feature but its completion ratio.
    """
    return build_from_career_rows(build_career_rows(facts), facts, fill)


def build_career_rows(facts: RaceFacts) -> DataFrame:
    """The results with all other sources about drivers and with their races, as a staged table."""
    sources = (
        facts.lap_totals.drop("lap_count"),
        facts.car_stops,
        facts.qualifiers,
        _select_standings(facts, DRIVERS),
    )
    combined = entry_rows(
        facts, (*RESULT_COLUMNS, "points", "laps", "status_text"), sources
    )
    return stage(_with_race_columns(combined, facts), "entry-rows")


def build_from_career_rows(
    rows: DataFrame, facts: RaceFacts, fill: int | None = 0
) -> DataFrame:
    """The table, from :func:`career_rows` that hold whole careers."""
    careers = detect_window_skew(rows, MEASURES[DRIVERS])

    def driver_pass() -> DataFrame:
        history = partial(add_history, driver_inputs(rows), MEASURES[DRIVERS], careers)
        return compute_driver_features(history, rows, facts)

    def team_pass() -> DataFrame:
        hot = facts.long_careers("results", "constructor_id").out_of(careers.table_rows)
        wins = rows.filter(F.col(IS_ENTRY) & F.isnotnull("race_year")).withColumn(
            "entry_wins", _is_entry_win()
        )
        return compute_team_features(
            add_history(team_inputs(rows, facts), MEASURES[TEAMS], hot), wins, facts
        )

    # A pass with hot groups runs jobs of its own while it is being planned.
    return assemble(
        *run_concurrently(
            rows.sparkSession, lambda make: make(), (driver_pass, team_pass)
        ),
        facts,
        fill,
    )


def assemble(
    drivers: DataFrame, teams: DataFrame, facts: RaceFacts, fill: int | None = 0
) -> DataFrame:
    """The table, from the :func:`driver_features` and :func:`team_features`."""
    table = fill_nulls(
        _with_team_and_field_features(drivers, teams, facts),
        dict.fromkeys(FILLED_FEATURES, fill),
    )
    in_time = {
        name: F.when(F.isnotnull("race_year"), F.col(name))
        for name in FEATURES
        if name != "completion_ratio"
    }
    return _with_competitors(table.withColumns(in_time), facts).select(*COLUMNS)


def driver_inputs(rows: DataFrame) -> DataFrame:
    """The :func:`career_rows` with all that the drivers' measures read."""
    inputs = rows.withColumns(
        {
            **entry_outcomes(),
            "grid_place": driver_form.grid_place(F.col("best_grid")),
            "is_dnf": dnf_unless_finished("status_text"),
            "is_timed": F.isnotnull("best_lap_ms"),
            "is_top_three": championship.is_top_three(),
            "is_table_row": F.col(IS_ENTRY),
            "known_laps_led": F.col("laps_led"),
        }
    )
    # Races that the calendar lacks take no place in any history.
    marks = {
        m.mark: F.col(m.mark) & F.isnotnull("race_year")
        for m in MEASURES[DRIVERS].values()
    }
    return inputs.fillna(0, ["laps_led", "stop_count"]).withColumns(marks)


def compute_driver_features(
    history: Callable[..., DataFrame], amounts: DataFrame, facts: RaceFacts
) -> DataFrame:
    """The entries with all features that depend on their driver's rows alone.

    ``history`` adds the measures to the inputs, and takes a ``then`` as :func:`add_history` does. ``amounts``
    holds all ``points`` and ``laps_led`` by circuit and year, in rows of any grain.
    """

    def one_row_per_entry(measured: DataFrame) -> DataFrame:
        """An entry's first start, that of the lowest team id, need not be its first-entered row."""
        starts = measured.withColumn(
            "start", F.when(F.col(IS_START), F.struct("constructor_id", "grid_mean"))
        )
        first = {
            "first_start": WindowOrdering(ENTRY_KEY, ("result_id",)).min(
                "start", WHOLE_GROUP
            )
        }
        return add_history(starts, first, facts.hot("results", *ENTRY_KEY)).filter(
            "is_table_row"
        )

    entries = history(then=one_row_per_entry).withColumns(
        {
            "prior_grid_mean": F.bround(
                "first_start.grid_mean", driver_form.GRID_DECIMALS
            ),
            "prior_points": driver_form.prior_points_after_warmup(fill=None),
        }
    )
    return circuit_records.with_recent_circuit_totals(
        entries, amounts, facts, fill=None
    )


def team_inputs(rows: DataFrame, facts: RaceFacts) -> DataFrame:
    """One row per race and constructor with a result or a standing, with all that the teams' measures read."""
    results = rows.filter(F.col(IS_RESULT) & F.isnotnull("race_year")).drop(
        "standings_position", "has_standing"
    )
    return (
        results.unionByName(
            facts.dated(_select_standings(facts, TEAMS)), allowMissingColumns=True
        )
        .groupBy(*TEAM_ENTRY_KEY, *CALENDAR_COLUMNS)
        .agg(
            F.max(IS_RESULT).alias("has_raced"),
            F.sum("points").alias("total_points"),
            F.max(to_indicator(F.col("position_order") == 1)).alias("is_win"),
            F.sum(_is_entry_win()).alias("entry_wins"),
            *(
                F.max(name).alias(name)
                for name in ("standings_position", "has_standing")
            ),
        )
        .withColumn("is_top_three", championship.is_top_three())
    )


def compute_team_features(
    history: DataFrame, wins: DataFrame, facts: RaceFacts
) -> DataFrame:
    """Per race and constructor with a result, the features that depend on that team's rows alone.

    ``history`` is the inputs with their measures. ``wins`` holds all ``entry_wins`` by circuit and year.
    """
    teams = circuit_records.with_recent_team_wins(
        history.filter("has_raced"), wins, facts, fill=None, won="entry_wins"
    )
    return teams.select(
        *TEAM_ENTRY_KEY,
        *TEAM_FEATURES,
        championship.round_points("team_points").alias("team_score"),
    )


def with_names(results: DataFrame, facts: RaceFacts) -> DataFrame:
    """The identifiers, race date and label for rows of the archive's results; null where unlisted."""
    return _with_competitors(_with_race_columns(results, facts), facts).select(
        *IDENTIFIERS, "race_date", LABEL
    )


def compute_completion_ratio(facts: RaceFacts) -> DataFrame:
    """``race_laps``, the most laps that anyone drove, and each driver's ``completion_ratio`` of it."""
    entries = (
        facts.archive["results"]
        .groupBy(*ENTRY_KEY)
        .agg(F.min_by("laps", "result_id").alias("laps"))
    )
    longest = WindowOrdering(("race_id",), ("driver_id",)).max("laps", WHOLE_GROUP)
    rows = add_history(entries, {"race_laps": longest}, facts.hot("results", "race_id"))
    return rows.select(
        *ENTRY_KEY,
        "race_laps",
        F.try_divide("laps", "race_laps").alias("completion_ratio"),
    )


def _with_race_columns(rows: DataFrame, facts: RaceFacts) -> DataFrame:
    races = facts.archive["races"].select("race_id", *RACE_COLUMNS)
    return rows.join(races, "race_id", "left")


def _with_competitors(rows: DataFrame, facts: RaceFacts) -> DataFrame:
    for table, key in (("drivers", "driver_id"), ("constructors", "constructor_id")):
        rows = lookup(
            rows,
            facts.archive[table],
            [key],
            facts.hot("results", key),
            spread_by="result_id",
        )
    return rows.withColumnRenamed("position_order", LABEL)


def _select_standings(facts: RaceFacts, title: Championship) -> DataFrame:
    standings = championship.get_official_standings(facts, title)
    return standings.select(
        "race_id",
        title.competitor,
        "standings_position",
        F.lit(True).alias("has_standing"),
    )


def _is_entry_win() -> Column:
    return to_indicator(F.col(IS_ENTRY) & (F.col("position_order") == 1))


def _with_team_and_field_features(
    entries: DataFrame, teams: DataFrame, facts: RaceFacts
) -> DataFrame:
    """The entries with their team's features, and with those that compare them to the rest of their race."""
    hot = facts.hot("results", "race_id").out_of(facts.archive["results"].count())
    place = championship.rank_within_race("score")
    measures = {
        "driver_rank_before": place,
        "race_laps": place.timeline.max("laps", WHOLE_GROUP),
    }
    drivers = add_history(
        entries.withColumn("score", championship.round_points("points_before")),
        measures,
        hot,
    )
    ranked_teams = add_history(
        teams, {"team_rank_before": championship.rank_within_race("team_score")}, hot
    )
    return drivers.join(ranked_teams, list(TEAM_ENTRY_KEY), "left").withColumns(
        {
            "completion_ratio": F.try_divide("laps", "race_laps"),
            **{
                rank: F.col(rank).cast("int")
                for rank in ("driver_rank_before", "team_rank_before")
            },
        }
    )
