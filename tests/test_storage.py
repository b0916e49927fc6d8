import json
import logging
from types import SimpleNamespace

import pytest

from pitwall.sources.keyed_table import KeyedTable
from pitwall.sources.reports import save_and_describe, create_small_dataframe
from pitwall.sources.storage import (
    CHECKPOINT_SETTING,
    load_json,
    save_json,
    get_shared_folder,
    stage,
)

SCHEMA = "key int, value string"


def test_stage_writes_to_configured_checkpoint_dir(spark):
    files = stage(spark.range(3), "numbers").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in path for path in files)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_json_round_trip_preserves_key_order_and_precision(spark, tmp_path):
    document = {"b": 0.1 + 0.2, "a": None, "levels": ["", "é\n"]}
    save_json(spark, document, f"{tmp_path}/document")
    assert list(load_json(spark, f"{tmp_path}/document").items()) == list(
        document.items()
    )


@pytest.mark.parametrize("rows", [[(2, None), (1, "a")], []])
def test_save_reports_shape_and_null_counts(spark, tmp_path, caplog, rows):
    with caplog.at_level(logging.INFO, "pitwall"):
        save_and_describe(
            create_small_dataframe(spark, rows, SCHEMA).orderBy("key"),
            f"{tmp_path}/table",
        )
    assert f"Saved {len(rows)} rows and 2 columns" in caplog.text
    assert f"'value': {len(rows) // 2}" in caplog.text
    description = json.loads((tmp_path / "table" / "_description.json").read_text())
    assert description == {
        "rows": len(rows),
        "columns": 2,
        "nulls": {"key": 0, "value": len(rows) // 2},
    }


@pytest.mark.parametrize("buckets", [1, 50])
def test_upsert_replaces_inserts_and_deletes_rows_by_key(spark, tmp_path, buckets):
    table = KeyedTable(
        spark,
        str(tmp_path),
        ["key"],
        SCHEMA,
        snapshot_every=3 if buckets == 1 else 1,
        buckets=buckets,
    )
    assert table.latest_batch() is None and table.read().isEmpty()
    batches = [
        ([(1, "a"), (1, "b"), (2, "a")], [], [(1, "a"), (1, "b"), (2, "a")]),
        ([(1, "c"), (3, "c")], [], [(1, "c"), (2, "a"), (3, "c")]),
        ([(3, None)], [2, 3], [(1, "c"), (3, None)]),
        ([(4, "e")], [1], [(3, None), (4, "e")]),
        ([(2, "f")], [], [(2, "f"), (3, None), (4, "e")]),
    ]
    for batch_id, (rows, replaced_keys, expected) in enumerate(batches):
        table.upsert(
            batch_id,
            create_small_dataframe(spark, rows, SCHEMA),
            create_small_dataframe(spark, zip(replaced_keys), "key int"),
        )
        assert sorted(table.read().collect()) == expected
        assert sorted(table.written_in(batch_id).collect()) == rows
    assert sorted(table.read(before=2).collect()) == batches[1][2]
    assert table.read(
        keys=create_small_dataframe(spark, [(4,), (9,)], "key int")
    ).collect() == [(4, "e")]
    batches_read = {path.split("/")[-3] for path in table.read().inputFiles()}
    assert batches_read == ({"batch=3", "batch=4"} if buckets == 1 else {"batch=4"})


def test_small_upserts_and_key_lookups_skip_unrelated_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA, buckets=8)
    table.upsert(
        0, create_small_dataframe(spark, [(key, "first") for key in range(200)], SCHEMA)
    )
    for batch_id in (1, 2, 3):
        table.upsert(
            batch_id, create_small_dataframe(spark, [(7, f"change {batch_id}")], SCHEMA)
        )
    (updated_bucket,) = {
        bucket_dir.name for bucket_dir in tmp_path.glob("batch=[123]/bucket=*")
    }
    assert table.read().filter("value = 'first'").count() == 199
    for file in tmp_path.glob("batch=0/*/*.parquet"):
        if file.parent.name != updated_bucket:
            file.write_text(
                "a made-up broken file, which a read of other buckets would stumble over"
            )
    assert table.read(
        keys=create_small_dataframe(spark, [(7,)], "key bigint")
    ).collect() == [(7, "change 3")]


def test_uncommitted_batch_is_ignored_and_retry_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA)
    table.upsert(0, create_small_dataframe(spark, [(1, "old")], SCHEMA))
    (tmp_path / "batch=1").mkdir()
    (tmp_path / "batch=1" / "part-0.parquet").write_text("a made-up broken file")
    assert (table.latest_batch(), table.read().collect()) == (0, [(1, "old")])
    for _ in range(2):
        table.upsert(1, create_small_dataframe(spark, [(1, "new")], SCHEMA))
        assert table.read().collect() == [(1, "new")]
    with pytest.raises(ValueError, match="already past batch 0"):
        table.upsert(0, create_small_dataframe(spark, [], SCHEMA))


def test_partition_pruning_handles_moved_and_deleted_keys(spark, tmp_path):
    schema = "key int, part int, year int"
    table = KeyedTable(
        spark, str(tmp_path), ["key", "part"], schema, buckets=2, period="year"
    )
    initial_rows = [
        (1, 1, 2020),
        (2, 1, 2020),
        (3, 1, 2024),
        (3, 2, 2024),
        (4, 1, None),
    ]
    table.upsert(0, create_small_dataframe(spark, initial_rows, schema))
    table.upsert(
        1,
        create_small_dataframe(spark, [(2, 1, 2025)], schema),
        create_small_dataframe(spark, [(3, 2)], "key int, part int"),
    )
    recent_rows = [(2, 1, 2025), (3, 1, 2024), (4, 1, None)]
    assert sorted(table.read().collect()) == [(1, 1, 2020), *recent_rows]
    for file in tmp_path.glob("batch=0/year=2020/*/*.parquet"):
        file.write_text(
            "a made-up broken file, which a read of earlier years would stumble over"
        )
    assert (
        sorted(
            table.read(
                create_small_dataframe(spark, zip([2, 3, 4]), "key int"), since=2024
            ).collect()
        )
        == recent_rows
    )
    with pytest.raises(Exception, match="year=2020"):
        table.read().collect()
