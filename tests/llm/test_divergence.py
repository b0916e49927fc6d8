import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pitwall.llm.divergence import DivergenceAudit
from pitwall.llm.pair_tiles import TilingConfig
from pitwall.sources.reports import create_small_dataframe
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
)

LABELS_SCHEMA = "lang string, source string"


def reference_divergence_report(rows, min_documents, smoothing, top_terms):
    """Compute the expected report by comparing every pair of sources in each language, term by term."""
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_shares(counts, vocab):
        total = sum(counts[term] + smoothing for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + smoothing) // total for term in vocab}

    report = []
    for lang, sources in term_counts.items():
        vocab = [
            term for term, count in doc_freqs[lang].items() if count >= min_documents
        ]
        baseline = compute_shares(sum(sources.values(), Counter()), vocab)
        source_shares = {
            source: compute_shares(counts, vocab) for source, counts in sources.items()
        }
        for source, p in source_shares.items():
            pairs = {
                item: sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for item, q in source_shares.items()
                if item != source
            }
            terms = {
                t: (p[t] - baseline[t]) ** 2 // baseline[t]
                for t in vocab
                if sources[source][t] and p[t] > baseline[t]
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                report += [
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, start=1)
                ]
    return sorted(report)


def build_edge_case_corpus():
    rng = random.Random(3)
    sources = ["hot"] * 4 + ["Zed", "émile", "￮", "🙂", "", None]
    rows = [
        (n, generate_text(n, 60), rng.choice(["en", "de", None]), rng.choice(sources))
        for n in range(150)
    ]
    rows += [
        (None, text, "en", source)
        for text in EDGE_CASE_TEXTS
        for source in ("hot", "hot", "Zed")
    ]
    rows += [(1, LONG_TEXT + " ￮ 🙂", "en", "long")] * 3
    return rows + [
        (2, "123", "en", "no terms"),
        (3, "rare", "xx", "a"),
        (4, None, "xx", "b"),
        (5, "", "alone", "a"),
    ]


@pytest.mark.parametrize(
    ("settings", "tiling"),
    [((3, 1, 200), TilingConfig()), ((1, 2, 7), TilingConfig(sources=2, uses=900))],
)
def test_report_matches_reference(spark, settings, tiling):
    rows = build_edge_case_corpus()
    documents_df = add_conflicting_columns(
        create_documents_df(spark, rows, LABELS_SCHEMA),
        "term",
        "part",
        "item",
        "value",
        "rank",
        "other",
    )
    report_df = DivergenceAudit(*settings, tiling).report(documents_df.repartition(3))
    assert sorted(map(tuple, report_df.collect())) == reference_divergence_report(
        rows, *settings
    )
    assert "Cartesian" not in get_executed_plan(
        report_df
    ) and "NestedLoop" not in get_executed_plan(report_df)


def test_tied_terms_with_different_counts_are_ranked_alphabetically(spark):
    # Additive smoothing of 12 billion makes the shares so close that most divergences round down to the same value.
    word_counts = {"d": 5, "a": 4, "c": 3, "b": 2}
    rows = [
        (
            1,
            " ".join(
                word for word, count in word_counts.items() for _ in range(1000 * count)
            ),
            "en",
            "own",
        )
    ]
    rows.append((2, "z " * 20_000, "en", "other"))
    report_df = DivergenceAudit(1, 12 * 10**9, 3).report(
        create_documents_df(spark, rows, LABELS_SCHEMA)
    )
    terms_df = report_df.filter("part = 'term' AND source = 'own'").select(
        "item", "value", "rank"
    )
    assert sorted(terms_df.collect()) == [("a", 0, 1), ("b", 0, 2), ("c", 0, 3)]
    assert sorted(map(tuple, report_df.collect())) == reference_divergence_report(
        rows, 1, 12 * 10**9, 3
    )


def test_tile_sizes_are_bounded_with_skewed_source(spark):
    term_counts_df = spark.sql(
        """SELECT 'en' AS lang, if(id < 20000, 'hot', string(id % 400)) AS source,
            string(if(id < 20000, id, id div 400)) AS term, 1L AS count FROM range(60000)"""
    )
    count_columns = (F.count("*").alias(name) for name in ("used", "mass"))
    source_stats_df = term_counts_df.groupBy("lang", "source").agg(
        *count_columns, F.lit(20_000).alias("kept")
    )
    tiles_df = TilingConfig(sources=100, uses=1_000).tiles(
        term_counts_df, source_stats_df, DivergenceAudit().share
    )
    band_sizes_df = tiles_df.groupBy("low_band", "high_band", "slice", "band").agg(
        F.count("term"), F.count_distinct("source")
    )
    *_, term_counts, source_counts = zip(*band_sizes_df.collect())
    assert (
        max(term_counts) < 1_750
        and max(source_counts) < 125
        and sum(term_counts) == 60_000 * 5
    )


def test_pair_sums_are_exact_with_many_maximal_divergences(spark):
    count = 10**12
    names = [str(number) for number in range(30)]
    term_counts_df = create_small_dataframe(
        spark,
        [("en", name, name, count) for name in names],
        f"{LABELS_SCHEMA}, term string, count bigint",
    )
    source_stats_df = term_counts_df.selectExpr(
        "lang", "source", "1L AS used", "30L AS kept", "count + 30 AS mass"
    )
    value_counts_df = (
        TilingConfig()
        .divergences(term_counts_df, source_stats_df, DivergenceAudit().share)
        .groupBy("value")
        .count()
    )
    max_share = 1 + 10**9 * (count + 1) // (count + 30)
    assert value_counts_df.collect() == [
        ((max_share - 1) ** 2 + (max_share - 1) ** 2 // max_share, 30 * 29)
    ]


def test_shares_stay_exact_for_counts_of_any_size(spark):
    cases = [
        (0, 7),
        (9_223_372_035, 10**10),
        (9_223_372_036, 10**10),
        (3 * 10**15, 7 * 10**15 + 1),
    ]
    shares_df = create_small_dataframe(
        spark, cases, "count bigint, mass bigint"
    ).select(DivergenceAudit().share(F.col("count"), F.col("mass")))
    assert [share for (share,) in shares_df.collect()] == [
        1 + 10**9 * (count + 1) // total for count, total in cases
    ]
