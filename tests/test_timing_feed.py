"""All API responses in this module, including the malformed ones, are synthetic test data."""

import csv
import json

import pytest

from pitwall.plans.feeds import timing
from tests.support import force_skew_handling, write_archive


def write_api_responses(spark, folder, *responses):
    rows = [
        {
            "response_id": response_id,
            "endpoint": endpoint,
            "params": params,
            "http_status": 200,
            "body": json.dumps(records),
        }
        for response_id, (endpoint, params, records) in enumerate(responses)
    ]
    return write_archive(spark, folder, api_responses=rows)


def read_csv(folder):
    rows = []
    for part_file in folder.glob("part-*.csv"):
        with part_file.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


TWO_YEAR_RESPONSES = [
    ("meetings", "year=2023", [{"meeting_key": 1, "year": 2023}]),
    ("meetings", "year=2024", [{"meeting_key": 2, "year": 2024}]),
    ("weather", "meeting_key=1", [{"humidity": 10}, {"humidity": 10}]),
    ("weather", "meeting_key=2", [{"humidity": "n/a"}]),
]


def run_backfill(spark, tmp_path, responses, **year_range):
    archive_df = timing.weather_archive_backfill(
        spark,
        write_api_responses(spark, tmp_path, *responses),
        str(tmp_path),
        **year_range,
    )
    return sorted(
        archive_df.select(
            "meeting_year", "meeting_key", "record_index", "humidity"
        ).collect()
    )


def test_interrupted_backfill_resumes_without_reprocessing_completed_years(
    spark, tmp_path, monkeypatch
):
    original_touch = timing.touch

    def fail_on_2024_marker(session, marker):
        if "year=2024" in marker:
            raise OSError("made-up outage")
        original_touch(session, marker)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(timing, "touch", fail_on_2024_marker)
        run_backfill(spark, tmp_path, TWO_YEAR_RESPONSES)
    completed_files = list(tmp_path.glob("weather_archive/year=2023/part-*"))
    captured_dfs = []
    original_parse = timing.counting_responses
    monkeypatch.setattr(
        timing,
        "counting_responses",
        lambda df, name: captured_dfs.append(df) or original_parse(df, name),
    )
    assert run_backfill(spark, tmp_path, TWO_YEAR_RESPONSES) == [
        (2023, 1, 0, 10),
        (2023, 1, 1, 10),
        (2024, 2, 0, None),
    ]
    assert completed_files and all(part_file.exists() for part_file in completed_files)
    assert [row.params for df in captured_dfs for row in df.collect()] == [
        "meeting_key=2"
    ]


def test_backfill_rerun_applies_corrections_within_year_range(spark, tmp_path):
    assert len(run_backfill(spark, tmp_path, TWO_YEAR_RESPONSES, last_year=2023)) == 2
    assert len(run_backfill(spark, tmp_path, TWO_YEAR_RESPONSES, first_year=2024)) == 3
    moved_meeting = ("meetings", "year=2023", [{"meeting_key": 1, "year": 2024}])
    corrected_weather = ("weather", "meeting_key=1", [{"humidity": 55}])
    assert run_backfill(
        spark, tmp_path, [*TWO_YEAR_RESPONSES, moved_meeting, corrected_weather]
    ) == [(2024, 1, 0, 55), (2024, 2, 0, None)]


def test_backfill_writes_no_archive_without_records(spark, tmp_path):
    assert run_backfill(spark, tmp_path, TWO_YEAR_RESPONSES[:2]) == []
    assert (
        run_backfill(
            spark,
            tmp_path,
            [
                *TWO_YEAR_RESPONSES[:2],
                ("weather", "meeting_key=1", []),
                ("meetings", "", {}),
            ],
        )
        == []
    )
    assert not (tmp_path / "weather_archive").exists()
    skipped_df = spark.read.parquet(f"{tmp_path}/weather_skipped").select(
        "response_id", "reason"
    )
    assert sorted(skipped_df.collect()) == [(2, "empty"), (3, "malformed")]


@pytest.mark.parametrize("hot_rows", [500_000, 1])
def test_laps_are_enriched_with_tyres_weather_gap_and_overtakes(
    spark, tmp_path, hot_rows
):
    def make_response(endpoint, field_names, *rows):
        records = [
            {
                "session_key": 1,
                "driver_number": 7,
                **dict(zip(field_names.split(), row)),
            }
            for row in rows
        ]
        return endpoint, "", records

    t1, t2, t3 = (f"2024-05-05T12:0{minute}:00Z" for minute in range(3))
    lap_rows = [(1, t1, 60), (2, t2, 60.5), (3, t3, None), (4, None, 9)]
    overtake_rows = [(t2, 7, 8), (t2, 7, 8), (t3, 9, 7)]
    responses = [
        make_response("laps", "lap_number date_start lap_duration", *lap_rows),
        make_response(
            "stints",
            "lap_start lap_end compound tyre_age_at_start",
            (1, 2, "SOFT", 3),
            (2, 3, "HARD", 0),
        ),
        make_response(
            "weather",
            "date track_temperature rainfall",
            (t2, 30, 1),
            (t2, 31, None),
            (None, 99, 1),
        ),
        make_response(
            "intervals",
            "date gap_to_leader driver_number",
            (t1, 1.5),
            (t3, "+1 LAP"),
            (t2, 9.0, 8),
        ),
        make_response(
            "overtakes",
            "date overtaking_driver_number overtaken_driver_number",
            *overtake_rows,
        ),
    ]
    with force_skew_handling(spark, hot_rows):
        laps = (
            timing.session_race_dynamics(
                spark, write_api_responses(spark, tmp_path, *responses)
            )
            .orderBy("lap_number")
            .collect()
        )
    assert [lap[-7:] for lap in laps] == [
        ("SOFT", 3, None, None, 1.5, 0, 0),
        ("HARD", 0, 31, None, 1.5, 1, 1),
        ("HARD", 1, 31, None, None, None, None),
        (None,) * 7,
    ]


def test_export_preserves_values_as_text(spark, tmp_path):
    records = [
        {"gap": 1.5, "segments": [1, None], "a.b": 'say "é"'},
        {"gap": "+1 LAP", "GAP": 2**63, "none": None},
    ]
    timing.session_feed_export(
        spark,
        write_api_responses(spark, tmp_path, ("intervals", "", records)),
        str(tmp_path),
    )
    assert read_csv(tmp_path / "feed_export" / "intervals.csv") == [
        {
            "GAP": "",
            "a.b": 'say "é"',
            "gap#2": "1.5",
            "none": "",
            "segments": "[1,null]",
        },
        {"GAP": str(2**63), "a.b": "", "gap#2": "+1 LAP", "none": "", "segments": ""},
    ]


def test_export_prevents_path_traversal_and_overwrites_previous_export(spark, tmp_path):
    responses = [("laps", "", [{"lap": 1}]), ("../up", "", [{"x": 1}])]
    timing.session_feed_export(
        spark, write_api_responses(spark, tmp_path, *responses), str(tmp_path)
    )
    timing.session_feed_export(
        spark,
        write_api_responses(spark, tmp_path, *responses, ("laps", "", [])),
        str(tmp_path),
    )
    assert [
        path.name for path in (tmp_path / "feed_export").iterdir() if path.is_dir()
    ] == ["..%2Fup.csv"]
    assert sorted(row["outcome"] for row in read_csv(tmp_path / "feed_export")) == [
        "empty",
        "saved",
    ]


@pytest.mark.parametrize("hot_rows", [500_000, 2])
def test_car_traces_compute_distance_speed_and_lap_number(spark, tmp_path, hot_rows):
    car_key = {"session_key": 1, "driver_number": 44}

    def make_timestamp(seconds):
        return f"2024-03-02T15:{seconds // 60:02}:{seconds % 60:02}Z"

    def make_position(seconds, x, y, **overrides):
        return {**car_key, "date": make_timestamp(seconds), "x": x, "y": y, **overrides}

    def make_lap(lap_number, start_seconds, duration):
        return {
            **car_key,
            "lap_number": lap_number,
            "date_start": make_timestamp(start_seconds),
            "lap_duration": duration,
        }

    first_batch = [
        make_position(10, 9, 9),
        make_position(0, 0, 0, z=1),
        make_position(5, None, 0),
        make_position(7, 1, 1, driver_number=None),
    ]
    second_batch = [
        make_position(100, 3, 4),
        make_position(10, 8, 8),
        make_position(10, 3, 4),
        make_position(20, 3, 4),
        make_position(2_000, 3, -15),
    ]
    laps = [
        make_lap(1, 0, 10),
        make_lap(2, 10, 1_990),
        make_lap(7, 20, 0.5),
        make_lap(9, 100, None),
        make_lap(None, 0, 3_000),
        make_lap(8, 100, -1),
    ]
    responses = [
        ("location", "a", first_batch),
        ("location", "b", [*second_batch, make_position(0, 5, 5, session_key=2)]),
    ]
    folder = write_api_responses(
        spark,
        tmp_path,
        *responses,
        ("laps", "a", laps * 2),
        ("location", "b", {"error": "busy"}),
    )
    with force_skew_handling(spark, hot_rows):
        traces_df = timing.session_car_traces(spark, folder).orderBy(
            "session_key", "measured_at"
        )
    assert [row[3:] for row in traces_df.collect()] == [
        (0, 0, 1, None, None, 0, 1),
        (3, 4, None, 5, 0.5, 5, 2),
        (3, 4, None, 0, 0, 5, 7),
        (3, 4, None, 0, 0, 5, 2),
        (3, -15, None, 19, 0.01, 24, None),
        (5, 5, None, None, None, 0, None),
    ]
