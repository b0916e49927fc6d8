"""Check that streaming output matches batch output regardless of arrival order, failures and restarts."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from pitwall.plain_sql import render_sql
from pitwall.sources.keyed_table import KeyedTable
from pitwall.streaming import laps, results, weather
from tests.messy_archive import generate_messy_tables
from tests.support import assert_same_rows, run_sql, create_table_df

# (streaming job, source table, name of the reference SQL query for the expected output)
STREAMS = [
    (results.stream_driver_race_base, "results", "named_entries"),
    (results.stream_season_dnf_rate, "results", "driver_season_dnf_rate"),
    (results.stream_driver_form, "results", "current_driver_form"),
    (laps.stream_lap_summary, "lap_times", "lap_summary"),
    (weather.stream_weather_archive, "api_responses", "weather_records"),
]


def append_to_landing(spark, base_dir, table, rows):
    create_table_df(spark, table, rows).coalesce(1).write.mode("append").parquet(
        f"{base_dir}/landing"
    )


@pytest.mark.parametrize(
    ("job", "table", "statement"), STREAMS, ids=[statement for *_, statement in STREAMS]
)
def test_stream_recovers_from_failure_after_sink_write(
    spark, messy_dir, tmp_path, monkeypatch, job, table, statement
):
    archive_kwargs = {"data_dir": messy_dir} if table == "results" else {}
    run_stream = partial(
        job,
        spark,
        landing_dir=f"{tmp_path}/landing",
        output_dir=str(tmp_path),
        files_per_batch=1,
        **archive_kwargs,
    )
    rows = generate_messy_tables()[table]
    random.Random(8).shuffle(rows)
    original_upsert = KeyedTable.upsert

    def fail_after_second_batch(keyed_table, batch_id, *args, **kwargs):
        original_upsert(keyed_table, batch_id, *args, **kwargs)
        if batch_id == 1:
            raise OSError("made-up outage")

    for offset in range(3):
        append_to_landing(spark, tmp_path, table, rows[offset::4])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patch.setattr(KeyedTable, "upsert", fail_after_second_batch)
        run_stream()
    append_to_landing(spark, tmp_path, table, rows[3::4])
    run_stream()
    assert_same_rows(run_stream(), run_sql(render_sql(statement), messy_dir))


def test_weather_archive_reflects_latest_parseable_responses(spark, tmp_path):
    def ingest_response(response_id, endpoint, body, status=200):
        params = "meeting_key=7" if endpoint == "weather" else "year=2024"
        response = {
            "response_id": response_id,
            "endpoint": endpoint,
            "params": params,
            "http_status": status,
        }
        append_to_landing(
            spark, tmp_path, "api_responses", [{**response, "body": body}]
        )
        archive_df = weather.stream_weather_archive(
            spark, f"{tmp_path}/landing", str(tmp_path)
        )
        return sorted(archive_df.select("humidity", "location").collect())

    # These response bodies, including the truncated one, are synthetic test data.
    assert ingest_response(2, "weather", '[{"humidity": 1}, {"humidity": 2}]') == []
    assert ingest_response(
        3, "meetings", '[{"meeting_key": 7, "location": "Old"}]'
    ) == [(1, "Old"), (2, "Old")]
    assert ingest_response(5, "weather", '[{"humidity": 3}]') == [(3, "Old")]
    assert ingest_response(4, "weather", '[{"humidity": 4}]') == [(3, "Old")]
    assert ingest_response(6, "weather", '[{"humidity"') == [(3, "Old")]
    assert ingest_response(
        7, "meetings", '[{"meeting_key": 7, "location": "New"}]'
    ) == [(3, "New")]
    assert ingest_response(8, "meetings", "[]") == []
    skipped_df = spark.read.parquet(f"{tmp_path}/weather_archive_current/skipped")
    assert sorted(skipped_df.select("response_id", "reason").collect()) == [
        (6, "malformed"),
        (8, "empty"),
    ]


def test_stream_uses_rocksdb_state_store(spark, tmp_path):
    append_to_landing(
        spark, tmp_path, "lap_times", generate_messy_tables()["lap_times"][:9]
    )
    laps.stream_lap_summary(spark, f"{tmp_path}/landing", str(tmp_path))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "lap_summary" / "checkpoint" / "offsets" / "0").read_text()
    )
