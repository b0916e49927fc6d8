import random
import re
from collections import Counter
from dataclasses import replace

from pitwall.llm.quality import QualityRules
from pitwall.llm.text_measures import compute_text_metrics
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
    split_words,
)

RULES = QualityRules(max_documents=2, min_words=5)


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference(spark):
    eight_gram = "a b c d e f g h"
    repetitive_texts = [
        eight_gram,
        eight_gram,
        f"{eight_gram} x {eight_gram}",
        "z " * 8,
        "z " * 9,
        "a\n\n \na\n \na \n#<|a\r\na",
    ]
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, *repetitive_texts]
    rows = (
        create_documents_df(spark, enumerate(texts))
        .coalesce(1)
        .select("text", compute_text_metrics("text"))
        .collect()
    )
    assert [tuple(metrics) for _, metrics in rows] == [
        reference_quality_counts(text) for text in texts
    ]


def test_line_frequency_counts_distinct_documents_per_host(spark):
    bodies = [generate_text(seed, 8) for seed in range(9)]
    cases = [
        (
            0,
            f"Page 1 of 20\n{bodies[0]}\n\npage 2 of 20",
            "a",
            f"{bodies[0]}\n",
            2,
            True,
        ),
        (1, f"{bodies[1]}\n  PAGE\t3  of 4\r", "a", bodies[1], 1, True),
        (2, "page 9 of 9\nonly this remains", "a", "only this remains", 1, False),
        (3, f"Page 1 of 20\n{bodies[3]}", "b", f"Page 1 of 20\n{bodies[3]}", 0, True),
        *[
            (
                4,
                f"Home\nHome\nHome\n{bodies[4]}",
                "b",
                f"Home\nHome\nHome\n{bodies[4]}",
                0,
                True,
            )
        ]
        * 3,
        *[(None, f"{bodies[5]}\nContact", None, bodies[5], 1, True)] * 2,
        (None, f"{bodies[6]}\nContact", None, bodies[6], 1, True),
        (7, f"{bodies[7]}\nContact", None, bodies[7], 1, True),
        (8, None, None, None, 0, False),
        (9, "", "a", "", 0, False),
        (10, LONG_TEXT, "a", LONG_TEXT, 0, False),
    ]
    documents_df = create_documents_df(
        spark, [case[:3] for case in cases], "source string"
    )
    documents_df = add_conflicting_columns(
        documents_df, "kept", "n_words", "row", "others"
    )
    quality_df = RULES.judge(documents_df).select(
        "doc_id", "text", "source", "clean_text", "n_removed_lines", "kept"
    )
    assert Counter(map(tuple, quality_df.collect())) == Counter(cases)

    cleaned_df = RULES.clean(documents_df)
    assert cleaned_df.columns == documents_df.columns
    expected = Counter(
        (doc_id, text, "mine") for doc_id, _, _, text, _, is_kept in cases if is_kept
    )
    assert (
        Counter(map(tuple, cleaned_df.select("doc_id", "text", "kept").collect()))
        == expected
    )


def test_boilerplate_removal_matches_reference(spark):
    rng = random.Random(4)

    def generate_line():
        text = f"{generate_text(int(rng.expovariate(0.05)), 3)} {rng.randint(0, 99)}"
        return rng.choice([text, text.upper(), f" {text}\r".replace(" ", "\t "), ""])

    def normalize_line(line):
        return tuple(split_words(re.sub("[0-9]+", "0", line.lower())))

    hosts = rng.choices(["large", "small", None], [10, 2, 1], k=300)
    rows = [
        (n, "\n".join(generate_line() for _ in range(rng.randint(1, 9))), host)
        for n, host in enumerate(hosts)
    ]
    doc_freq = Counter(
        (host, line_key)
        for _, text, host in rows
        for line_key in set(map(normalize_line, text.split("\n")))
        if line_key
    )
    expected = []
    for doc_id, text, host in rows:
        retained_lines = [
            line
            for line in text.split("\n")
            if doc_freq[host, normalize_line(line)] <= max(2, 0.05 * hosts.count(host))
        ]
        n_removed_words = len(split_words(text)) - sum(
            len(split_words(line)) for line in retained_lines
        )
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                text.count("\n") + 1 - len(retained_lines),
                n_removed_words,
            )
        )
    quality_df = replace(RULES, max_share=0.05).judge(
        create_documents_df(spark, rows, "source string")
    )
    assert (
        sorted(
            quality_df.select(
                "doc_id", "clean_text", "n_removed_lines", "n_removed_words"
            ).collect()
        )
        == expected
    )
    assert 100 < sum(row[2] > 0 for row in expected) < 300


def test_boilerplate_must_exceed_both_thresholds_and_mostly_boilerplate_documents_are_rejected(
    spark,
):
    notice = generate_text("notice", 30)
    rows = [(n, f"{generate_text(n, 9 + n)}\n{notice}", "small") for n in range(3)]
    rows += [
        (n, f"{generate_text(n, 9)}\n{notice if n < 13 else ''}", "large")
        for n in range(10, 40)
    ]
    quality_df = replace(RULES, max_share=0.1).judge(
        create_documents_df(spark, rows, "source string")
    )
    affected_df = quality_df.filter("n_removed_words > 0 OR NOT kept").select(
        "doc_id", "n_removed_words", "depleted", "kept"
    )
    assert sorted(affected_df.collect()) == [
        (0, 30, True, False),
        (1, 30, False, True),
        (2, 30, False, True),
    ]
