"""Helpers for building small test corpora. All text in this directory is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.reports import create_small_dataframe

LONG_TEXT = " ".join(f"w{number * 7919 % 30011}" for number in range(60_000))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 345 ... !!!",
    "Two  Words\n",
    "no\u00a0break \u00a0 wide\u3000 space\u2028\nnext\x85 line\x1c\x1f nul\x00byte",
    "ΟΔΟΣ İstanbul STRAẞE ǅ e\u0301 \u0301J\u030c ﬁn Привет, МИР.",
    "日本語のテキスト。🙂👩‍👩‍👧 𝔘𝔫𝔦 ٣٤",
    "It's 'S we'LL don't,stop.,now a...b <|endoftext|>,<|startoftext|>x  <|ENDOFTEXT|> </w> a</w>",
    "a" * 3_000 + " " + "!" * 500,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: object,
    num_words: int,
    syllables: Sequence[str] = "ka lo mi nu pe ra so ti vu we ba do".split(),
) -> str:
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any columns in ``extra_schema``."""
    return create_small_dataframe(
        spark,
        rows,
        ", ".join(filter(None, ["doc_id bigint, text string", extra_schema])),
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names may collide with an operator's output or temporary columns."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*names, "_salt", "count", "a.b", "_" * 12)}
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
