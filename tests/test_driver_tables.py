import csv
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from pitwall.features import (
    championship,
    circuit_records,
    driver_form,
    driver_race_table,
)
from pitwall.features.facts import ENTRY_KEY, RaceFacts
from pitwall.operators import history
from pitwall.plain_sql import render_sql
from pitwall.plans.drivers.tables import (
    driver_race_feature_table,
    driver_season_table,
    history_fill_audit,
    refresh_feature_table,
)
from pitwall.sources.keyed_table import KeyedTable
from pitwall.sources.schemas import TABLES
from pitwall.sources.storage import stage
from tests.messy_archive import generate_messy_tables
from tests.support import (
    create_archive,
    assert_same_rows,
    data_dir,
    run_sql,
    force_skew_handling,
    values,
    write_archive,
)


def build_career_facts(spark, *results, years=None):
    """Build RaceFacts from partial results. By default, the n-th result belongs to race n of a single season."""
    venue = {"series_id": 1, "circuit_id": 1}
    races = [
        {
            "race_id": n,
            "race_year": year,
            "race_round": n,
            "race_date": date(year, n, 1),
            **venue,
        }
        for n, year in enumerate(years or [2020] * len(results), start=1)
    ]
    defaults = {"driver_id": 1, "constructor_id": 1, "position_order": 2, "points": 0.0}
    rows = [
        {"result_id": n, "race_id": n, **defaults, **result}
        for n, result in enumerate(results, start=1)
    ]
    return RaceFacts(create_archive(spark, races=races, results=rows))


def test_pit_lane_start_counts_toward_window_but_not_grid_mean(spark):
    facts = build_career_facts(spark, *({"grid": grid} for grid in (3, 0, 5, 7)))
    assert values(
        driver_form.compute_grid_form(facts), "prior_grid_mean", "race_id"
    ) == [None, 3, 3, 4]
    assert values(
        driver_form.compute_grid_form(facts, races=2), "prior_grid_mean", "race_id"
    ) == [None, 3, 3, 5]
    assert values(
        driver_form.compute_grid_form(facts, min_races=2), "prior_grid_mean", "race_id"
    ) == [None, None, None, 4]


def test_prior_points_are_zero_until_history_exceeds_window_size(spark):
    facts = build_career_facts(
        spark, *({"points": float(points)} for points in range(1, 6))
    )
    assert values(
        driver_form.compute_result_form(facts, races=2), "prior_points", "race_id"
    ) == [0, 0, 0, 5, 7]
    assert values(
        facts.entry_history({"plain": driver_form.points(2)}), "plain", "race_id"
    ) == [0, 1, 3, 5, 7]


def test_prior_team_wins_exclude_teammate_win_in_same_race(spark):
    facts = build_career_facts(
        spark,
        {"position_order": 1},
        {"race_id": 1, "driver_id": 2, "position_order": 1},
        {},
    )
    assert values(
        circuit_records.compute_prior_team_wins(facts), "team_circuit_wins", "race_id"
    ) == [0, 1]


def test_recent_team_wins_handle_non_consecutive_years(spark):
    facts = build_career_facts(
        spark,
        *({"position_order": position} for position in (1, 2, 2, 1)),
        years=[2001, 2003, 2004, 2009],
    )
    wins_df = circuit_records.with_recent_team_wins(
        facts.team_entries, facts.entries, facts, years=2
    )
    assert values(wins_df, "team_circuit_wins_3y", "race_id") == [0, 0, 0, 1]
    assert values(wins_df, "raced_years_wins", "race_id") == [0, 1, 1, 0]


def test_tied_drivers_share_rank_despite_floating_point_error(spark):
    scores = [
        (1, 1, 0.1),
        (2, 1, 0.2),
        (1, 2, 0.3),
        (3, 1, 0.0),
        (3, 2, 0.0),
        (3, 3, 0.0),
    ]
    facts = build_career_facts(
        spark,
        *(
            {"race_id": race, "driver_id": driver, "points": p}
            for race, driver, p in scores
        ),
    )
    ranks_df = championship.compute_driver_ranks(facts).filter("race_id = 3")
    assert values(ranks_df, "driver_rank_before", "driver_id") == [1, 1, 3]
    assert values(ranks_df, "returning_rank", "driver_id") == [1, 1, 0]


def test_pre_race_features_do_not_leak_race_outcome(spark):
    tables = generate_messy_tables()
    race_id = next(
        r["race_id"]
        for r in tables["races"]
        if (r["race_year"], r["race_round"]) == (2024, 5)
    )
    outcome = {
        "grid": 2,
        "position_order": 1,
        "points": 99.0,
        "laps": 1,
        "status_text": "Engine",
        "lap_position": 1,
    }
    outcome |= {"quali_position": 1, "standings_position": 1}
    modified_tables = {
        name: [
            (
                row | outcome | {"lap_ms": row.get("lap_ms") and 1}
                if row.get("race_id") == race_id
                else row
            )
            for row in rows
        ]
        for name, rows in tables.items()
    }
    before_df, after_df = (
        driver_race_table.build(RaceFacts(create_archive(spark, **data)))
        for data in (tables, modified_tables)
    )
    columns = [*ENTRY_KEY, *driver_race_table.PRE_RACE_FEATURES]
    changed_ids = {
        row.race_id
        for row in set(after_df.select(columns).collect())
        - set(before_df.select(columns).collect())
    }
    assert changed_ids and race_id not in changed_ids


def test_training_table_is_written_in_calendar_order_and_overwritten_on_rerun(
    spark, messy_dir, tmp_path
):
    for _ in range(2):
        features_df = driver_race_feature_table(spark, messy_dir, str(tmp_path))
    rows = []
    for part_path in sorted((tmp_path / "driver_race_table").glob("part-*.csv")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    assert (
        len(rows) == features_df.count() and tuple(rows[0]) == driver_race_table.COLUMNS
    )
    sort_keys = [
        [int(row[name] or 9999) for name in ("race_year", "race_round", *ENTRY_KEY)]
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys) and len(set(map(tuple, sort_keys))) == len(
        sort_keys
    )


def test_fill_audit_distinguishes_imputed_values_from_true_zeros(spark, tmp_path):
    archive = build_career_facts(
        spark,
        {"position_order": 1},
        {},
        {"position_order": 1},
        years=[2020, 2020, 2021],
    ).archive
    tables = {
        name: [row.asDict() for row in archive[name].collect()] for name in TABLES
    }
    standing = {"driver_id": 1, "standings_points": 0.0, "standings_position": 4}
    tables["driver_standings"] = [
        {"race_id": race_id, **standing} for race_id in (1, 2)
    ]
    archive_dir = write_archive(spark, tmp_path, **tables)
    audit = {
        (year, feature): tuple(stats)
        for year, feature, *stats in history_fill_audit(spark, archive_dir).collect()
    }
    assert len(audit) == 24
    assert (
        audit[2020, "prior_laps_led"]
        == audit[2020, "driver_top_three_standings"]
        == (2, 1, 1, 0, 0)
    )
    assert (
        audit[2020, "circuit_wins"]
        == audit[2020, "team_circuit_wins"]
        == (2, 1, 0, 0.5, 1)
    )
    assert audit[2020, "driver_previous_standing"] == (2, 1, 0, 2, 4)
    assert (audit[2021, "circuit_points_3y"], audit[2021, "team_circuit_wins_3y"]) == (
        (1, 0, 1, 0, 0),
        (1, 0, 0, 1, 1),
    )
    for feature in (
        "prior_points",
        "circuit_laps_led_3y",
        "team_previous_standing",
        "driver_top_three_standings",
    ):
        assert audit[2021, feature] == (1, 1, 0, 0, None)


def test_skewed_histories_are_sliced_once_per_window_ordering(spark, monkeypatch):
    staged_labels = []
    monkeypatch.setattr(
        history,
        "stage",
        lambda df, label: staged_labels.append(label) or stage(df, label),
    )
    with force_skew_handling(spark, 100):
        features_df = driver_race_table.build(RaceFacts.read(spark, data_dir("sf0.01")))
        assert_same_rows(
            features_df,
            run_sql(render_sql("driver_race_feature_table"), data_dir("sf0.01")),
        )
    assert len(staged_labels) == 4


def test_rebuild_deletes_rows_for_year_with_withdrawn_results(
    spark, messy_dir, tmp_path
):
    counts_before = (
        driver_season_table(spark, messy_dir, str(tmp_path))
        .groupBy("race_year")
        .count()
        .collect()
    )
    tables = generate_messy_tables()
    withdrawn_race_ids = {
        race["race_id"] for race in tables["races"] if race["race_year"] == 2024
    }
    tables["results"] = [
        row for row in tables["results"] if row["race_id"] not in withdrawn_race_ids
    ]
    after_df = driver_season_table(
        spark,
        write_archive(spark, tmp_path / "archive", **tables),
        str(tmp_path),
        2024,
        2024,
    )
    assert [
        year
        for year, _ in set(counts_before)
        ^ set(after_df.groupBy("race_year").count().collect())
    ] == [2024]


def test_overlapping_year_range_builds_match_full_build(spark, messy_dir, tmp_path):
    assert driver_season_table(spark, messy_dir, str(tmp_path), 1990, 1991).isEmpty()
    for first_year, last_year in ((2023, None), (None, 2022), (2022, 2023)):
        seasons_df = driver_season_table(
            spark, messy_dir, str(tmp_path), first_year, last_year
        )
    assert_same_rows(seasons_df, run_sql(render_sql("driver_season_table"), messy_dir))


def read_rows_by_entry(archive_dir):
    rows = run_sql(render_sql("driver_race_feature_table"), archive_dir).to_pylist()
    return {(row["race_id"], row["driver_id"]): row for row in rows}


@pytest.mark.parametrize(
    "first_day", [(2025, 1, 1), (2025, 12, 24)], ids=["a year", "a week"]
)
def test_incremental_refresh_matches_full_rebuild_and_reports_changes(
    spark, tmp_path, monkeypatch, first_day
):
    since = datetime(*first_day, tzinfo=timezone.utc)
    tables = generate_messy_tables()
    output_dir = f"{tmp_path}/output"
    tables["results"].append(
        tables["results"][0] | {"result_id": 0, "driver_id": 99, "loaded_at": since}
    )
    incremental_tables = {name: tables[name] for name in ("results", "lap_times")}
    initial_load = {
        name: [row for row in rows if row["loaded_at"] < since]
        for name, rows in incremental_tables.items()
    }
    archive_dir = write_archive(spark, tmp_path / "archive", **tables | initial_load)
    rows_before = read_rows_by_entry(archive_dir)
    assert refresh_feature_table(
        spark, archive_dir, output_dir, since.isoformat()
    ).count() == len(rows_before)

    # Remove the laps from the initial load to verify that a refresh doesn't read them.
    new_laps = [
        row for row in incremental_tables["lap_times"] if row["loaded_at"] >= since
    ]
    write_archive(
        spark, archive_dir, results=incremental_tables["results"], lap_times=new_laps
    )
    original_upsert = KeyedTable.upsert

    def fail_during_upsert(table, batch, rows, replacing=None):
        if "surname" in rows.columns:
            rows = table.read().withColumn(
                "surname", F.raise_error("made-up outage").cast("string")
            )
        original_upsert(table, batch, rows, replacing)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(KeyedTable, "upsert", fail_during_upsert)
        refresh_feature_table(spark, archive_dir, output_dir, since.isoformat())

    refreshed_table = refresh_feature_table(
        spark, archive_dir, output_dir, since.isoformat()
    ).toArrow()
    write_archive(spark, archive_dir, **incremental_tables)
    assert_same_rows(
        refreshed_table.drop("change_kind"),
        run_sql(render_sql("driver_race_feature_table"), archive_dir),
    )
    change_kinds = {
        (row["race_id"], row["driver_id"]): row["change_kind"]
        for row in refreshed_table.to_pylist()
    }
    assert set(change_kinds.values()) == {"inserted", "updated", "unchanged"}
    assert change_kinds == {
        key: (
            "inserted"
            if key not in rows_before
            else "unchanged" if row == pytest.approx(rows_before[key]) else "updated"
        )
        for key, row in read_rows_by_entry(archive_dir).items()
    }

    rerun_df = refresh_feature_table(spark, archive_dir, output_dir, since.isoformat())
    assert rerun_df.filter("change_kind != 'unchanged'").isEmpty()
    assert_same_rows(rerun_df.drop("change_kind"), refreshed_table.drop("change_kind"))


def test_refresh_resumes_from_saved_career_state_without_earlier_races(spark, tmp_path):
    tables = generate_messy_tables()
    output_dir = f"{tmp_path}/output"
    years_by_race = {
        r["race_id"]: {r["race_year"], r["race_date"].year if r["race_date"] else 9999}
        for r in tables["races"]
    }

    def get_load_year(row):
        """Return the year at whose end the row is loaded. One driver's 2024 rows arrive a year late."""
        year = min(years_by_race.get(row["race_id"], {2023}))
        return max(2025 if (year, row["driver_id"]) == (2024, 3) else year, 2023)

    def write_snapshot(name, year, row_filter=lambda row: True):
        incremental_tables = {
            table: [
                row
                | {
                    "loaded_at": datetime(
                        get_load_year(row), 12, 30, tzinfo=timezone.utc
                    )
                }
                for row in tables[table]
            ]
            for table in ("results", "lap_times")
        }
        snapshot = tables | {
            table: [row for row in rows if get_load_year(row) <= year]
            for table, rows in incremental_tables.items()
        }
        race_tables = (
            "results",
            "lap_times",
            "qualifying",
            "pit_stops",
            "driver_standings",
            "constructor_standings",
        )
        return write_archive(
            spark,
            tmp_path / name,
            **snapshot | {t: [*filter(row_filter, snapshot[t])] for t in race_tables},
        )

    refresh_feature_table(
        spark, write_snapshot("first", 2023), output_dir, "2023-12-01"
    )
    for year in (2024, 2025):
        archive_dir = write_snapshot(
            f"recent{year}",
            year,
            lambda row: max(years_by_race.get(row["race_id"], {0})) >= 2024,
        )
        refreshed_df = refresh_feature_table(
            spark, archive_dir, output_dir, f"{year}-12-01"
        ).drop("change_kind")
        assert_same_rows(
            refreshed_df,
            run_sql(
                render_sql("driver_race_feature_table"),
                write_snapshot(f"whole{year}", year),
            ),
        )
