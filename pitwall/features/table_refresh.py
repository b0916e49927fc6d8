"""Incrementally refresh the driver-race table to match a full rebuild, reading only changed races from the archive.

The state stored with the table consists of each race's *inputs* (only the data the features need) and yearly
summaries (totals and trailing values) for each driver and team. A refresh recomputes the inputs of the changed races
and diffs them against the stored inputs to find the affected drivers and teams. Each affected history resumes from
its summaries before the year of its earliest change and is recomputed over the stored inputs. This includes that
year's earlier races, because ranks depend on season points and a win at a circuit also changes the yearly features
of earlier races there.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.features import driver_race_table as table
from pitwall.features.championship import DRIVERS, TEAMS, Championship
from pitwall.features.circuit_records import DRIVER_CIRCUIT_KEY, TEAM_CIRCUIT_KEY
from pitwall.features.entry_rows import IS_ENTRY, IS_RESULT
from pitwall.features.facts import (
    ORDER_BY_ROUND,
    CALENDAR_COLUMNS,
    ENTRY_KEY,
    SEASON_KEY,
    RaceFacts,
    merge_lap_totals,
)
from pitwall.features.table_store import LAST_YEAR, TableStore, Upsert
from pitwall.operators.history import WindowOrdering, preceding_rows, detect_window_skew
from pitwall.operators.keyed import (
    differences,
    lookup_stored,
    net_differences,
    filter_by_keys,
    build_key_filter,
)
from pitwall.operators.ledger import (
    FIRST_PERIOD_COL,
    PERIOD_COL,
    IncrementalWindowState,
)
from pitwall.session import run_concurrently
from pitwall.sources.archive import Archive
from pitwall.sources.storage import stage

# Absolute tolerance within which doubles are treated as unchanged.
TOLERANCE = 1e-9

_CHAMPIONSHIPS = (DRIVERS, TEAMS)

# The year column for each ordering. When ordered by date, races with a null date sort last.
_YEAR_COLUMNS = {"race_year": "race_year", "race_date": "date_year"}
_UNDATED_YEAR = 2**31 - 1

# Grouping key and value columns of the yearly circuit totals behind the three-year features.
_YEARLY_TOTAL_SPECS = {
    DRIVERS: (DRIVER_CIRCUIT_KEY, ("points", "known_laps_led")),
    TEAMS: (TEAM_CIRCUIT_KEY, ("entry_wins",)),
}

# Source tables for the inputs, in addition to results and laps.
_SOURCE_TABLES = (
    "qualifying",
    "pit_stops",
    "driver_standings",
    "constructor_standings",
)

# Result columns that affect the rest of the field, or the result's own row when it is not part of any history.
_OUTCOME_COLUMNS = (
    *ENTRY_KEY,
    *table.RESULT_COLUMNS,
    "points",
    "laps",
    IS_ENTRY,
    *CALENDAR_COLUMNS,
    "date_year",
)


def run_initial_load(store: TableStore, archive: Archive) -> None:
    """Write the full table, its inputs and the career summaries. The store must already contain the lap totals."""
    facts = RaceFacts(
        archive, merge_lap_totals(store.daily_laps.written_in(store.batch))
    )
    calendar_df = _select_calendar(archive)
    inputs = _inputs(facts)
    state_upserts = [Upsert(store.calendar(calendar_df), calendar_df)]
    for championship, df in inputs.items():
        summaries_df = _CareerHistory(championship, df, facts).summaries()
        state_upserts += [
            Upsert(store.inputs(championship, df), df),
            Upsert(store.careers(championship, summaries_df), summaries_df),
        ]
    table_df = table.build_from_career_rows(inputs[DRIVERS], facts).withColumn(
        "change_kind", F.lit("inserted")
    )
    store.commit(
        state_upserts,
        table_df.join(calendar_df.select("race_id", LAST_YEAR), "race_id", "left"),
    )


def refresh(store: TableStore, archive: Archive, races: DataFrame) -> None:
    """Insert, update and delete all rows affected by changes to ``races`` or to the calendar.

    The archive must contain the full calendar and name lookup tables, but other tables only need rows for those
    races. The store must already contain their lap totals. It is safe to include unchanged races. Features are
    recomputed only where a change can affect them and keep their stored values elsewhere.
    """
    changes = _ChangeSet(store, archive, races)
    scope = _AffectedScope(changes)
    inputs = dict(
        zip(
            _CHAMPIONSHIPS,
            run_concurrently(archive.spark, scope.inputs, _CHAMPIONSHIPS),
        )
    )
    facts = RaceFacts(archive.replace(results=inputs[DRIVERS].filter(IS_RESULT)))

    def recompute_history(championship: Championship) -> tuple[DataFrame, Upsert]:
        history = _CareerHistory(championship, inputs[championship], facts)
        starts_df = scope.starts[championship]
        recent_df = (
            _with_first_period(history.summaries(), starts_df)
            .filter(F.col(PERIOD_COL) >= F.col(FIRST_PERIOD_COL))
            .drop(FIRST_PERIOD_COL)
        )
        target = store.careers(championship, recent_df)
        affected_keys_df = starts_df.select(championship.competitor)
        stored_df = _with_first_period(
            target.read(affected_keys_df, before=store.batch), starts_df
        )
        prior_df = stage(
            stored_df.filter(F.col(PERIOD_COL) < F.col(FIRST_PERIOD_COL)).drop(
                FIRST_PERIOD_COL
            ),
            "earlier-years",
        )
        return history.features(starts_df, prior_df), Upsert(
            target, prior_df.unionByName(recent_df), affected_keys_df
        )

    feature_dfs, career_upserts = zip(
        *run_concurrently(archive.spark, recompute_history, _CHAMPIONSHIPS)
    )
    previous_df = store.table.read(
        inputs[DRIVERS].filter(IS_ENTRY).select(*ENTRY_KEY), since=scope.first_year
    )
    merged_df = scope.keep_unreached(
        _with_stored_version(table.assemble(*feature_dfs, facts), previous_df)
    )
    store.commit(
        [*changes.upserts(), *career_upserts],
        _get_rows_to_upsert(merged_df),
        changes.withdrawn_entries(),
    )


def get_batch_revisions(store: TableStore, batch_id: int) -> DataFrame:
    """Return the old and new value of each feature and label a batch updated. Reads only the updated rows' buckets."""
    updated_df = store.table.written_in(batch_id).filter(
        F.col("change_kind") == "updated"
    )
    df = _with_stored_version(
        updated_df, store.table.read(updated_df.select(*ENTRY_KEY), before=batch_id)
    )
    dtypes = dict(updated_df.dtypes)

    def build_revision(name: str) -> Column:
        old = F.col("stored")[name].cast("double")
        new = F.col(name).cast("double")
        revision = F.struct(
            F.lit(name).alias("column_name"),
            old.alias("old_value"),
            new.alias("new_value"),
        )
        return F.when(_is_changed(name, dtypes[name]), revision)

    revisions = F.array_compact(
        F.array(*map(build_revision, (*table.FEATURES, table.LABEL)))
    )
    return df.select(*ENTRY_KEY, "race_year", F.inline(revisions))


class _ChangeSet:
    """Recomputed inputs for the given races and those with calendar changes, diffed against the stored inputs."""

    def __init__(self, store: TableStore, archive: Archive, races: DataFrame) -> None:
        self._store = store
        self.calendar = _select_calendar(archive)
        self._moves = stage(
            differences(
                self.calendar, store.calendar(self.calendar).read(before=store.batch)
            ),
            "moves",
        )
        self._races = stage(
            races.union(self._moves.select("race_id")).distinct(), "changed-races"
        )

        filter_races = build_key_filter(self._races)
        source_dfs = {name: filter_races(archive[name]) for name in _SOURCE_TABLES}
        changed_archive = archive.replace(
            results=stage(filter_races(archive["results"]), "changed-results"),
            **source_dfs,
        )
        self._fresh = _inputs(
            RaceFacts(
                changed_archive, merge_lap_totals(filter_races(store.daily_laps.read()))
            )
        )
        self._stored = {
            championship: store.inputs(championship, df)
            for championship, df in self._fresh.items()
        }
        first_year = _get_min_year(
            filter_races(self.calendar)
            .select("race_year")
            .union(self._moves.select("race_year"))
        )

        def diff_inputs(championship: Championship) -> DataFrame:
            previous_df = self._stored[championship].read(
                self._races, store.batch, since=first_year
            )
            return stage(
                differences(self._fresh[championship], previous_df), "changed-inputs"
            )

        self.differences = dict(
            zip(
                _CHAMPIONSHIPS,
                run_concurrently(archive.spark, diff_inputs, _CHAMPIONSHIPS),
            )
        )

    def inputs_since(self, championship: Championship, year: int) -> DataFrame:
        """Return the current inputs of the changed races and of all races in or after ``year`` in either ordering."""
        recent_races_df = self.calendar.filter(F.col(LAST_YEAR) >= year)
        unchanged_races_df = recent_races_df.select("race_id").join(
            self._races, "race_id", "left_anti"
        )
        return self._fresh[championship].unionByName(
            self._stored[championship].read(
                unchanged_races_df, self._store.batch, since=year
            )
        )

    def withdrawn_entries(self) -> DataFrame:
        changed_keys_df = self.differences[DRIVERS].filter(IS_ENTRY).select(*ENTRY_KEY)
        return changed_keys_df.subtract(
            self._fresh[DRIVERS].filter(IS_ENTRY).select(*ENTRY_KEY)
        )

    def upserts(self) -> list[Upsert]:
        """Return the upserts that update the stored calendar and inputs."""
        updates = [(self._store.calendar(self.calendar), self.calendar, self._moves)]
        updates += [
            (
                self._stored[championship],
                self._fresh[championship],
                self.differences[championship],
            )
            for championship in _CHAMPIONSHIPS
        ]
        keyed_updates = (
            (target, df, diff_df.select(*target.key).distinct())
            for target, df, diff_df in updates
        )
        return [
            Upsert(target, filter_by_keys(df, keys_df), keys_df)
            for target, df, keys_df in keyed_updates
        ]


class _AffectedScope:
    """The scope to recompute: seasons with changed results, and each competitor's history from its ``starts`` year."""

    def __init__(self, changes: _ChangeSet) -> None:
        self._changes = changes
        diffs = changes.differences
        # A new entry needs its team's features even when the team's own inputs are unchanged.
        outcome_diff_df = net_differences(
            diffs[DRIVERS].filter(IS_RESULT), _OUTCOME_COLUMNS
        )

        def get_start_years(
            championship: Championship, *diff_dfs: DataFrame
        ) -> DataFrame:
            year_dfs = (
                df.select(
                    championship.competitor,
                    F.least(*_YEAR_COLUMNS.values()).alias("year"),
                )
                for df in diff_dfs
            )
            years_df = reduce(DataFrame.union, year_dfs).dropna()
            return years_df.groupBy(championship.competitor).agg(
                F.min("year").alias(FIRST_PERIOD_COL)
            )

        season_races_df = filter_by_keys(
            changes.calendar, outcome_diff_df.select(*SEASON_KEY).distinct()
        )
        races_df = (
            season_races_df.select("race_id")
            .union(outcome_diff_df.select("race_id"))
            .distinct()
        )
        scope_dfs = (
            get_start_years(DRIVERS, diffs[DRIVERS]),
            get_start_years(TEAMS, diffs[TEAMS], outcome_diff_df),
            races_df,
        )
        driver_starts_df, team_starts_df, self._races = run_concurrently(
            races_df.sparkSession, partial(stage, label="touched"), scope_dfs
        )
        self.starts = {DRIVERS: driver_starts_df, TEAMS: team_starts_df}
        self.first_year = _get_min_year(
            driver_starts_df.union(team_starts_df).select(FIRST_PERIOD_COL)
        )

    def inputs(self, championship: Championship) -> DataFrame:
        """Return the inputs in an affected season, or in or after the start year of their driver or team."""
        df = self._changes.inputs_since(championship, self.first_year)
        start_conditions = (
            F.col(LAST_YEAR) >= F.col(_start(c))
            for c in _CHAMPIONSHIPS
            if c.competitor in df.columns
        )
        is_affected = reduce(or_, start_conditions, F.col("in_season"))
        return stage(
            self._marked(df).filter(is_affected).select(*df.columns), "reached-inputs"
        )

    def keep_unreached(self, df: DataFrame) -> DataFrame:
        """Restore the ``stored`` value of every feature that the changes cannot have affected."""
        years_df = self._changes.calendar.select("race_id", "date_year", LAST_YEAR)
        df = self._marked(df.join(years_df, "race_id", "left"))
        is_affected = dict.fromkeys(table.FIELD_FEATURES, F.col("in_season"))
        for championship, features in (
            (DRIVERS, table.DRIVER_FEATURES),
            (TEAMS, table.TEAM_FEATURES),
        ):
            window_state = _ledger(championship)
            for name in features:
                year_col = (
                    window_state.period_of(name)
                    if name in table.MEASURES[championship]
                    else "race_year"
                )
                # A race removed from the calendar takes the recomputed values, which are null.
                is_affected[name] = F.isnull("race_year") | (
                    F.col(year_col) >= F.col(_start(championship))
                )
        stored = F.col("stored")
        return df.withColumns(
            {
                name: F.when(is_affected[name], df[name]).otherwise(stored[name])
                for name in is_affected
            }
        )

    def _marked(self, df: DataFrame) -> DataFrame:
        """Add the ``in_season`` flag and a start year for each competitor column present in ``df``."""
        df = df.join(
            self._races.withColumn("in_season", F.lit(True)), "race_id", "left"
        )
        for championship in (c for c in _CHAMPIONSHIPS if c.competitor in df.columns):
            df = _with_first_period(df, self.starts[championship]).withColumnRenamed(
                FIRST_PERIOD_COL, _start(championship)
            )
        return df


class _CareerHistory:
    """Computes yearly summaries and features for drivers or teams over the given inputs."""

    def __init__(
        self, championship: Championship, inputs: DataFrame, facts: RaceFacts
    ) -> None:
        self._title = championship
        self._facts = facts
        self._ledger = _ledger(championship)
        self._inputs = (
            table.driver_inputs(inputs) if championship == DRIVERS else inputs
        )
        self._hot = detect_window_skew(inputs, table.MEASURES[championship])

    def summaries(self) -> DataFrame:
        return self._ledger.summarise(self._inputs, self._hot)

    def features(self, starts_df: DataFrame, prior_df: DataFrame) -> DataFrame:
        """Compute features from each competitor's start year onward, resuming from the summaries in ``prior_df``."""
        key_cols, value_cols = _YEARLY_TOTAL_SPECS[self._title]
        inputs_df = _with_first_period(self._inputs, starts_df)
        recent_df = inputs_df.filter(
            F.col("race_year") >= F.col(FIRST_PERIOD_COL)
        ).select(*key_cols, "race_year", *value_cols)
        yearly_df = recent_df.union(
            prior_df.select(
                *key_cols, PERIOD_COL, *(f"yearly_{name}_sum" for name in value_cols)
            )
        )
        hot_keys = self._hot.out_of(self._hot.table_rows + prior_df.count())
        history_fn = partial(self._ledger.resume, prior_df, inputs_df, hot_keys)
        if self._title == DRIVERS:
            return table.compute_driver_features(
                history_fn,
                yearly_df.withColumnRenamed("known_laps_led", "laps_led"),
                self._facts,
            )
        return table.compute_team_features(history_fn(), yearly_df, self._facts)


def _select_calendar(archive: Archive) -> DataFrame:
    return _with_year_columns(archive["races"].select("race_id", *table.RACE_COLUMNS))


def _inputs(facts: RaceFacts) -> Mapping[Championship, DataFrame]:
    career_df = table.build_career_rows(facts)
    return {
        DRIVERS: _with_year_columns(career_df),
        TEAMS: _with_year_columns(
            stage(table.team_inputs(career_df, facts), "team-inputs")
        ),
    }


def _with_year_columns(df: DataFrame) -> DataFrame:
    date_year = F.when(
        F.isnotnull("race_year"), F.coalesce(F.year("race_date"), F.lit(_UNDATED_YEAR))
    )
    return df.withColumns(
        {"date_year": date_year, LAST_YEAR: F.greatest("race_year", date_year)}
    )


def _get_min_year(years_df: DataFrame) -> int:
    return years_df.agg(
        F.coalesce(F.min(*years_df.columns), F.lit(_UNDATED_YEAR))
    ).first()[0]


def _ledger(championship: Championship) -> IncrementalWindowState:
    key_cols, value_cols = _YEARLY_TOTAL_SPECS[championship]
    yearly_measures = {
        f"yearly_{name}": WindowOrdering(key_cols, ORDER_BY_ROUND).sum(
            name, preceding_rows()
        )
        for name in value_cols
    }
    return IncrementalWindowState(
        table.MEASURES[championship] | yearly_measures, _YEAR_COLUMNS
    )


def _start(championship: Championship) -> str:
    return f"{championship.name}_start"


def _with_first_period(df: DataFrame, starts_df: DataFrame) -> DataFrame:
    salt_col = PERIOD_COL if PERIOD_COL in df.columns else "race_id"
    return lookup_stored(
        df, starts_df, starts_df.drop(FIRST_PERIOD_COL).columns, salt_col
    )


def _with_stored_version(df: DataFrame, previous_df: DataFrame) -> DataFrame:
    return df.join(
        previous_df.select(
            *ENTRY_KEY, F.struct(*table.COLUMNS, LAST_YEAR).alias("stored")
        ),
        list(ENTRY_KEY),
        "left",
    )


def _get_rows_to_upsert(merged_df: DataFrame) -> DataFrame:
    """Return rows that are new, differ from their ``stored`` version, or are unchanged but must move partition."""
    dtypes = dict(merged_df.dtypes)
    has_changes = reduce(
        or_, (_is_changed(name, dtypes[name]) for name in table.COLUMNS)
    )
    change_kind = (
        F.when(F.isnull("stored"), "inserted")
        .when(has_changes, "updated")
        .when(_is_changed(LAST_YEAR, "int"), "unchanged")
    )
    return merged_df.select(
        *table.COLUMNS, LAST_YEAR, change_kind.alias("change_kind")
    ).dropna(subset="change_kind")


def _is_changed(name: str, data_type: str) -> Column:
    new, old = F.col(name), F.col("stored")[name]
    is_different = ~new.eqNullSafe(old)
    return (
        F.coalesce(F.abs(new - old) > TOLERANCE, is_different)
        if data_type == "double"
        else is_different
    )
