import hashlib
import os
import random

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.llm import backtracking, jobs
from pitwall.llm.backtracking import BacktrackingEncoder
from pitwall.llm.corpus import read_table
from pitwall.llm.token_matcher import NO_TOKEN, TokenMatcher, words_to_symbols
from pitwall.llm.tokenizer import DEFAULT_FILE, Tokenizer
from pitwall.llm.vocabulary import Vocabulary
from pitwall.sources.reports import create_small_dataframe
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import data_dir

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\t\u00a0\u3000\x85\x1c,.'sStTéÉßЯΣ1\u0301!#)|×ñ\x0b\r",
    "  ",
    "<|endoftext|>",
    "the",
    "'ll",
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[DEFAULT_FILE, BYTE_LEVEL_FILE])
def both(request, spark):
    return Tokenizer(
        spark, get_tokenizer_path(request.param)
    ), tokenizers.Tokenizer.from_file(get_tokenizer_path(request.param))


def reference_bpe_merge(word, merges):
    parts = list(word)
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(zip(parts, parts[1:]))
        if pair in merges
    ]:
        pos = min(candidates)[1]
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


def test_longest_match_equals_brute_force_across_lanes():
    rng = random.Random(0)
    token_strings = {
        "".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(300)
    }
    vocab = {token: token_id for token_id, token in enumerate(sorted(token_strings))}
    text = "".join(rng.choices("abc", [20, 20, 1], k=2_000))
    expected = [
        vocab.get(
            max(
                (token for token in vocab if text.startswith(token, pos)),
                key=len,
                default=None,
            ),
            NO_TOKEN,
        )
        for pos in range(len(text))
    ]
    assert TokenMatcher(vocab).longest(words_to_symbols([text])[0]).tolist() == expected


def test_rejects_out_of_vocabulary_symbol():
    with pytest.raises(ValueError, match="lacks"):
        BacktrackingEncoder({"a": 0}, []).encode(*words_to_symbols(["aba"]))


@pytest.mark.parametrize("few_words", [0, 20, 100], ids=["together", "mixed", "alone"])
@pytest.mark.parametrize("seed", range(5))
def test_backtracking_matches_reference_bpe_on_random_vocabularies(
    seed, few_words, monkeypatch
):
    monkeypatch.setattr(backtracking, "_FEW_WORDS", few_words)
    rng = random.Random(seed)
    for alphabet in ["a", "ab", "abc"] * 8:
        tokens, merges = list(alphabet), []
        for _ in range(60):
            pair = tuple(rng.choices(tokens, k=2))
            if "".join(pair) not in tokens and len("".join(pair)) <= 8:
                tokens.append("".join(pair))
                merges.append(pair)
        ids = {token: token_id for token_id, token in enumerate(tokens)}
        encoder = BacktrackingEncoder(
            ids, [(ids[left], ids[right], ids[left + right]) for left, right in merges]
        )
        words = ["".join(rng.choices(alphabet, k=length)) for length in range(40)]
        encoded, offsets = encoder.encode(*words_to_symbols(words))
        for word, start, stop in zip(words, offsets, offsets[1:]):
            assert [
                tokens[token_id] for token_id in encoded[start:stop]
            ] == reference_bpe_merge(word, merges)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_matches_reference_tokenizer(both, texts):
    tokenizer, reference = both
    encoded = tokenizer.vocabulary().encode(pa.array(texts)).to_pylist()
    assert encoded == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(0, 400) | st.integers(0, 60_000)), min_size=1, max_size=4
    )
)
def test_decode_matches_reference_tokenizer(both, id_lists):
    tokenizer, reference = both
    decoded = (
        tokenizer.vocabulary()
        .decode(pa.array(id_lists, pa.list_(pa.int32())))
        .to_pylist()
    )
    assert decoded == reference.decode_batch(id_lists, skip_special_tokens=False)


@pytest.mark.parametrize("name", [DEFAULT_FILE, BYTE_LEVEL_FILE])
def test_pair_table_collisions_do_not_affect_encoding(name, monkeypatch):
    monkeypatch.setattr(backtracking, "_PAIR_CELLS", 7)
    reference = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    vocab = Vocabulary(reference.to_str())
    for text in [generate_text(seed % 4, 500) for seed in range(9)]:
        assert vocab.encode(pa.array([text]))[0].as_py() == reference.encode(text).ids


def test_encodes_and_decodes_edge_case_rows_in_spark(spark, both):
    tokenizer, reference = both
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        generate_text(1, 40_000).replace(" ", ""),
    ]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts]), "ids"
    )
    rows = (
        documents_df.withColumn("ids", tokenizer.encode("text"))
        .withColumn("back", tokenizer.decode("ids"))
        .collect()
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == reference.decode(row.ids, skip_special_tokens=False)
        assert reference.decoder is None or row.back == (row.text or "")


def test_decode_skips_null_and_unknown_ids(spark):
    df = create_small_dataframe(
        spark, [(None,), ([],), ([0, None, -1, 10**6, 1],)], "ids array<int>"
    )
    assert [
        text for (text,) in df.select(Tokenizer(spark).decode("ids")).collect()
    ] == ["", "", '! "']


def test_rejects_unsupported_tokenizer_model(spark, tmp_path):
    tokenizers.Tokenizer(tokenizers.models.WordLevel({"a": 0}, "a")).save(
        f"{tmp_path}/words.json"
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        Tokenizer(spark, f"{tmp_path}/words.json")


def test_token_digests_match_reference_on_sample_corpus(spark):
    reference = tokenizers.Tokenizer.from_file(get_tokenizer_path(DEFAULT_FILE))
    expected = []
    for doc_id, text in (
        read_table(spark, data_dir("sf0.001"), "documents")
        .select("doc_id", "text")
        .collect()
    ):
        ids = reference.encode(text, add_special_tokens=False).ids
        hash_inputs = (
            " ".join(map(str, ids)),
            reference.decode(ids, skip_special_tokens=False),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert sorted(jobs.token_digests(spark, data_dir("sf0.001")).collect()) == sorted(
        expected
    )
