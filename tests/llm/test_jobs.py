"""End-to-end job tests covering parity with the reference SQL, held-out rows and empty tables."""

import runpy
import sys
import zlib

import pyarrow.parquet as pq
import pytest

from pitwall import cli
from pitwall.llm import jobs
from pitwall.llm.corpus import read_table
from pitwall.plain_sql import render_sql
from pitwall.sources.archive import table_path
from pitwall.sources.reports import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df
from tests.support import assert_same_rows, data_dir, run_sql

TABLES = ("documents", "labels", "pages", "embeddings")
EXACT_JOBS = [
    jobs.near_duplicate_groups,
    jobs.quality_verdicts,
    jobs.exact_duplicate_groups,
    jobs.url_verdicts,
    jobs.source_divergences,
    jobs.cleaned_line_digests,
]
TOKEN_JOBS = [jobs.token_digests, jobs.packed_pieces, jobs.training_shards]
MODEL_JOBS = [jobs.document_languages, jobs.toxicity_scores]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write the sample corpus plus edge-case rows and return its directory."""
    output_dir = str(tmp_path_factory.mktemp("corpus"))
    urls = [
        None,
        "",
        "net/",
        "h://NET/",
        "h://a.net",
        "x://Example.NET/en/?://org/fr/",
        "://org/fr/#",
        "h://xnet/",
    ]
    edge_cases_by_table = {
        "documents": create_documents_df(
            spark, enumerate(EDGE_CASE_TEXTS * 2, start=-50)
        ),
        "labels": create_small_dataframe(
            spark, [(-50, 1), (-49, None), (-999, 1)], "doc_id bigint, toxic int"
        ),
        "pages": create_small_dataframe(
            spark, enumerate(urls, start=-50), "page_id bigint, url string"
        ),
    }
    for table, edge_cases_df in edge_cases_by_table.items():
        sample_df = read_table(spark, data_dir("sf0.01"), table)
        sample_df.unionByName(edge_cases_df, allowMissingColumns=True).write.parquet(
            table_path(output_dir, table)
        )
    return output_dir


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_jobs_match_reference_sql(spark, corpus_dir, job):
    assert_same_rows(
        job(spark, corpus_dir), run_sql(render_sql(job.__name__), corpus_dir, TABLES)
    )


@pytest.mark.parametrize(
    "job", [*EXACT_JOBS, *TOKEN_JOBS, *MODEL_JOBS, jobs.embedding_codes]
)
def test_empty_tables_give_empty_results(spark, tmp_path, job):
    for table in TABLES:
        pq.write_table(
            pq.read_schema(table_path(data_dir("sf0.001"), table)).empty_table(),
            table_path(tmp_path, table),
        )
    assert job(spark, str(tmp_path)).collect() == []


def test_language_accuracy_on_held_out_documents(spark, corpus_dir):
    documents_df = read_table(spark, corpus_dir, "documents")
    rows = (
        jobs.document_languages(spark, corpus_dir)
        .join(documents_df.select("doc_id", "lang"), "doc_id")
        .collect()
    )
    assert len(rows) == documents_df.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [
        row.lang_pred == row.lang for row in rows if row.held_out and row.lang
    ]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark):
    input_dir = data_dir("sf0.1")
    rows = (
        jobs.toxicity_scores(spark, input_dir)
        .join(read_table(spark, input_dir, "labels"), "doc_id", "left")
        .collect()
    )
    assert len(rows) == read_table(spark, input_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    toxic_preds, non_toxic_preds = (
        [row.predicted for row in rows if row.held_out and row.toxic == label]
        for label in (1, 0)
    )
    assert (
        sum(toxic_preds) / len(toxic_preds) > 0.85
        and sum(non_toxic_preds) / len(non_toxic_preds) < 0.01
    )


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, tmp_path):
    relabel_projections = {
        "documents": "* EXCEPT (lang), if(crc32(string(doc_id)) % 4 = 2, 'xx', lang) AS lang",
        "labels": "doc_id, if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic",
    }
    for table, columns in relabel_projections.items():
        relabeled_df = spark.sql(
            f"SELECT {columns} FROM {{rows}}", rows=read_table(spark, corpus_dir, table)
        )
        relabeled_df.repartition(3).write.parquet(table_path(tmp_path, table))
    for job in MODEL_JOBS:
        assert_same_rows(job(spark, str(tmp_path)), job(spark, corpus_dir))


def test_jobs_run_from_the_command_line(spark, tmp_path, monkeypatch):
    files_df = create_documents_df(
        spark, [(1, "MIT License", "repo", "LICENSE")], "repository string, path string"
    )
    files_df.write.parquet(f"{tmp_path}/files")
    options = ["--files-path", f"{tmp_path}/files", "--save-to", f"{tmp_path}/found"]
    monkeypatch.setattr(sys, "argv", ["pitwall.llm", "file_licenses", *options])
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    runpy.run_module("pitwall.llm", run_name="__main__")
    assert spark.read.parquet(f"{tmp_path}/found").first().license == "MIT"
