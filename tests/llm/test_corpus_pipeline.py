import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pitwall.llm.corpus import read_table
from pitwall.llm.shards import ShardedDataset
from pitwall.llm.tokenizer import Tokenizer
from pitwall.sources.archive import table_path
from pitwall.sources.reports import create_small_dataframe
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import data_dir

EXTRA_COLUMNS_SCHEMA = "lang string, source string, n_chars bigint"

# Synthetic placeholder for an insult.
TOXIC_WORD = "grobblesnark"


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = {n: f"{generate_text(n, 60)}\nSubscribe to issue {n}" for n in range(100)}
    texts |= {
        n: f"{generate_text(n, 58)} {TOXIC_WORD} {TOXIC_WORD}\nSubscribe to issue {n}"
        for n in range(100, 140)
    }
    texts |= {
        200: "too short",
        201: None,
        202: f"{generate_text(202, 18)}\nSubscribe to issue 1",
    }
    texts |= {300: generate_text(3, 60), 400: f"{generate_text(4, 60)} and so on"}
    input_dir = str(tmp_path_factory.mktemp("pipeline"))
    rows = [(n, text, "xx", "site", text and len(text)) for n, text in texts.items()]
    create_documents_df(spark, rows, EXTRA_COLUMNS_SCHEMA).write.parquet(
        table_path(input_dir, "documents")
    )
    labels_df = create_small_dataframe(
        spark, [(n, int(n >= 100)) for n in range(130)], "doc_id bigint, toxic int"
    )
    labels_df.write.parquet(table_path(input_dir, "labels"))
    return input_dir


def test_each_stage_drops_expected_rows_from_previous_output(
    spark, corpus_dir, tmp_path
):
    packed_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    clean_ids = list(range(100))
    extra_ids_by_stage = {
        "toxicity": [200, 201, 202, 300, 400],
        "quality_rules": [300, 400],
        "exact_dedup": [400],
        "near_dedup": [],
    }
    for name, extra_ids in extra_ids_by_stage.items():
        stage_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert stage_df.dtypes == read_table(spark, corpus_dir, "documents").dtypes
        assert sorted(row.doc_id for row in stage_df.collect()) == clean_ids + extra_ids
    assert sorted(stage_df.collect()) == [
        (n, generate_text(n, 60), "xx", "site", len(generate_text(n, 60)))
        for n in clean_ids
    ]
    assert sorted(row.doc_id for row in packed_df.collect()) == clean_ids


def test_resumes_from_failed_stage_and_preserves_tokens(
    spark, corpus_dir, tmp_path, monkeypatch
):
    def fail_while_writing(spark, docs, sf_dir):
        return docs.withColumn(
            "text",
            F.when(F.col("doc_id") == 50, F.raise_error("disk full")).otherwise(
                docs.text
            ),
        )

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*stages[:3], ("near_dedup", fail_while_writing), stages[4]],
    )
    with pytest.raises(Exception, match="disk full"):
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    completed_stages = [(name, fail_while_writing) for name, _ in stages[:3]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*completed_stages, *stages[3:]])
    for _ in range(2):
        assert corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).count() == 100

    shards = ShardedDataset.open(spark, f"{tmp_path}/shards")
    records = np.concatenate([block for _, block in shards.records()])
    segments = shards.index(spark).select("slot", F.inline("pieces")).collect()
    documents_df = create_documents_df(
        spark, [(n, generate_text(n, 60)) for n in range(100)]
    )
    expected = dict(
        documents_df.select(
            "doc_id", F.array_append(Tokenizer(spark).encode("text"), 1)
        ).collect()
    )
    assert {
        row.doc_id: records[row.slot, row.offset :][: row.length].tolist()
        for row in segments
    } == expected
    with pytest.raises(FileExistsError, match="other input"):
        corpus_pipeline.run(spark, data_dir("sf0.001"), str(tmp_path))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, corpus_dir, name, stage):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]),
        (50, generate_text(50, 30)),
        (50, generate_text(50, 30)),
        (None, generate_text(51, 30)),
    ]
    documents_df = create_documents_df(
        spark, [(*row, None, None, None) for row in rows], EXTRA_COLUMNS_SCHEMA
    )
    documents_df = add_conflicting_columns(
        documents_df,
        "kept",
        "toxicity",
        "clean_text",
        "keep_id",
        "component_id",
        "tokens",
    )
    result_df = stage(spark, documents_df, corpus_dir)
    assert name == "packing" or result_df.dtypes == documents_df.dtypes
    ids = [row.doc_id for row in result_df.collect()]
    assert None in ids and ids.count(50) == (1 if name.endswith("dedup") else 2)
    assert stage(spark, documents_df.limit(0), corpus_dir).collect() == []
