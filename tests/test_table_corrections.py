"""Incremental refreshes from an archive of only the changed races, compared with a full rebuild in SQL."""

from contextlib import nullcontext
from datetime import date, datetime, timezone

import pytest

from pitwall.features.driver_race_table import FEATURES, LABEL
from pitwall.operators import keyed
from pitwall.plain_sql import render_sql
from pitwall.plans.drivers.tables import feature_revisions, refresh_feature_table
from tests.messy_archive import generate_messy_tables
from tests.support import assert_same_rows, run_sql, force_skew_handling, write_archive

RACE_KEYED_TABLES = (
    "results",
    "qualifying",
    "pit_stops",
    "driver_standings",
    "constructor_standings",
)
TODAY = datetime(2030, 1, 1, tzinfo=timezone.utc)


class TableUpdateHarness:
    """Holds a stored feature table and its source ``tables``, which tests modify before refreshing."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.tables = generate_messy_tables()
        self.rows = self._rebuilt()
        refresh_feature_table(
            spark, f"{folder}/whole", f"{folder}/output", TODAY.isoformat()
        )

    def race(self, series_id, year, race_round):
        race_key = {"series_id": series_id, "race_year": year, "race_round": race_round}
        return next(
            race for race in self.tables["races"] if race_key.items() <= race.items()
        )

    def rows_of(self, table_name, race):
        return [
            row for row in self.tables[table_name] if row["race_id"] == race["race_id"]
        ]

    def refresh(self, delivered, corrected=()):
        """Refresh from only the ``delivered`` races, verify rows, change kinds and revisions, and return the kinds."""
        race_ids = {race["race_id"] for race in delivered}
        delta = {
            name: [row for row in self.tables[name] if row["race_id"] in race_ids]
            for name in RACE_KEYED_TABLES
        }
        delta["lap_times"] = [
            row for row in self.tables["lap_times"] if row["loaded_at"] >= TODAY
        ]
        archive = write_archive(self.spark, self.folder / "part", **self.tables | delta)
        corrected_ids = [race["race_id"] for race in corrected]
        actual = refresh_feature_table(
            self.spark,
            archive,
            f"{self.folder}/output",
            TODAY.isoformat(),
            corrected_ids,
        ).toArrow()

        before, self.rows = index_by_entry(self.rows), self._rebuilt()
        assert_same_rows(actual.drop("change_kind"), self.rows)
        change_kinds = {
            key: row["change_kind"] for key, row in index_by_entry(actual).items()
        }
        assert change_kinds == {
            key: (
                "inserted"
                if key not in before
                else "unchanged" if row == pytest.approx(before[key]) else "updated"
            )
            for key, row in index_by_entry(self.rows).items()
        }
        revisions = feature_revisions(self.spark, f"{self.folder}/output").collect()
        assert {
            (race_id, driver_id, name): (old, new)
            for race_id, driver_id, _, name, old, new in revisions
        } == {
            (*key, name): pytest.approx((before[key][name], row[name]))
            for key, row in index_by_entry(self.rows).items()
            for name in (*FEATURES, LABEL)
            if key in before and row[name] != pytest.approx(before[key][name])
        }
        return change_kinds

    def _rebuilt(self):
        full_archive = write_archive(self.spark, self.folder / "whole", **self.tables)
        return run_sql(render_sql("driver_race_feature_table"), full_archive)


def index_by_entry(table):
    return {(row["race_id"], row["driver_id"]): row for row in table.to_pylist()}


@pytest.fixture
def upkeep(spark, tmp_path):
    return TableUpdateHarness(spark, tmp_path)


def test_late_rows_need_only_their_race_and_skip_earlier_year_partitions(upkeep):
    race = upkeep.race(1, 2024, 4)
    late_row = upkeep.rows_of("results", race)[0] | {"loaded_at": TODAY}
    # An extra entry with zero points leaves the team totals unchanged but still needs the team features.
    upkeep.tables["results"].append(
        late_row
        | {"result_id": 9_999, "driver_id": 99, "points": 0.0, "position_order": 9}
    )
    upkeep.tables["lap_times"].append(
        late_row | {"driver_id": 1, "lap": 500, "lap_position": 1, "lap_ms": 1}
    )
    earlier_year_files = list(
        upkeep.folder.glob("output/*_inputs/batch=0/last_year=202[0-3]/*/*.parquet")
    )
    assert {file.parts[-5] for file in earlier_year_files} == {
        "driver_inputs",
        "team_inputs",
    }
    for file in earlier_year_files:
        file.write_text(
            "a made-up broken file, which a read of earlier years would stumble over"
        )

    change_kinds = upkeep.refresh([race])
    assert change_kinds[race["race_id"], 99] == "inserted"
    assert {
        race_id for (race_id, _), kind in change_kinds.items() if kind == "updated"
    } - {race["race_id"]}
    assert set(upkeep.refresh([race]).values()) == {"unchanged"}
    rewritten_tables = {
        file.relative_to(upkeep.folder).parts[1]
        for file in upkeep.folder.glob("*/*/batch=2/*=*")
    }
    assert rewritten_tables == {"lap_totals"}


@pytest.mark.parametrize("split", [False, True], ids=["plain", "hot"])
def test_corrections_and_deletions_propagate_to_later_races(
    spark, upkeep, monkeypatch, split
):
    amended_race = upkeep.race(1, 2022, 2)
    withdrawal_race = upkeep.race(2, 2023, 5)
    voided_race = upkeep.race(2, 2024, 1)
    unlisted_race = {"race_id": 999}
    for name in RACE_KEYED_TABLES:
        for row in upkeep.rows_of(name, amended_race)[::2] + upkeep.rows_of(
            name, unlisted_race
        ):
            row.update(
                position_order=1, points=7.0, quali_position=1, standings_position=2
            )
        deleted_rows = upkeep.rows_of(name, voided_race) + [
            r for r in upkeep.rows_of(name, withdrawal_race) if r.get("driver_id") == 1
        ]
        upkeep.tables[name] = [
            row for row in upkeep.tables[name] if row not in deleted_rows
        ]

    races = [amended_race, withdrawal_race, voided_race, unlisted_race]
    monkeypatch.setattr(keyed, "MAX_LISTED_KEYS", 1 if split else len(races))
    with force_skew_handling(spark, 100) if split else nullcontext():
        change_kinds = upkeep.refresh(races, corrected=races)
    assert (withdrawal_race["race_id"], 1) not in change_kinds and (
        voided_race["race_id"],
        1,
    ) not in change_kinds
    assert set(change_kinds.values()) == {"updated", "unchanged"}


def test_refresh_detects_added_removed_and_rescheduled_races(upkeep):
    calendar = upkeep.tables["races"]
    undated = next(
        race
        for race in calendar
        if race["race_date"] is None and race["race_year"] < 2024
    )
    postponed = upkeep.race(2, 2021, 6)
    removed = upkeep.race(2, 2022, 4)
    added = upkeep.race(1, 2023, 1).copy()
    undated.update(race_date=date(undated["race_year"], 6, 1))
    postponed.update(race_year=2025, race_round=3, race_date=date(2025, 4, 1))
    added.update(race_id=999, race_round=3)
    calendar.remove(removed)
    calendar.append(added)
    assert upkeep.refresh([undated, postponed, removed, added])[999, 1] == "updated"

    # The next refresh must read each race from its new year and ignore the stale rows in its old year.
    season_opener = upkeep.race(2, 2025, 1)
    for row in upkeep.rows_of("results", season_opener):
        row["points"] += row["driver_id"]
    assert (
        "updated" in upkeep.refresh([season_opener], corrected=[season_opener]).values()
    )


def test_feature_revisions_raises_without_stored_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no such refresh"):
        feature_revisions(spark, str(tmp_path))
