"""Encoding texts to token ids and back, with a byte-level BPE vocabulary in the ``tokenizer.json`` format."""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.batches import map_texts, slices
from pitwall.llm.vocabulary import Vocabulary
from pitwall.sources.storage import ship_library

DEFAULT_FILE = "word_bpe_49k.json"

# Each distinct word is encoded once per slice, so larger slices reduce repeated work.
ENCODING_SLICE_BYTES = 6 << 20


class Tokenizer:
    """BPE tokenizer that matches the tokenizers library's output without special tokens, truncation or padding.

    ``path`` is a local file on the driver and defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    The definition is broadcast, and each Python worker builds its lookup tables once.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE),
            encoding="utf-8",
        ) as file:
            definition = file.read()
        config = json.loads(definition)
        _validate_supported_components(config)
        ship_library(spark)
        self.id_count = (
            max(
                *config["model"]["vocab"].values(),
                *(token["id"] for token in config["added_tokens"]),
            )
            + 1
        )
        self.sha256 = hashlib.sha256(definition.encode()).hexdigest()
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as an array of token IDs. Null, empty or wordless text yields an empty array.

        Special tokens that appear literally in the text are mapped to their IDs. Memory usage is about ten times
        the size of the text.
        """
        return map_texts(
            text,
            lambda texts: self.vocabulary().encode(texts),
            "array<int>",
            ENCODING_SLICE_BYTES,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token IDs, skipping null or unknown IDs. A null array yields an empty string."""

        @F.arrow_udf("string")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                yield from self._decode_in_slices(id_lists)

        return decode_udf(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` text, using one Python worker instead of two."""

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = self.vocabulary().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, pa.concat_arrays(self._decode_in_slices(ids))], ["ids", "decoded"]
            )

        return map_texts(
            text,
            encode_and_decode,
            "ids array<int>, decoded string",
            ENCODING_SLICE_BYTES,
        )

    def vocabulary(self) -> Vocabulary:
        """Return the cached vocabulary for use inside a task."""
        return _get_vocabulary(self._definition.value)

    def _decode_in_slices(self, id_lists: pa.Array) -> Iterator[pa.Array]:
        return (
            self.vocabulary().decode(id_lists[rows])
            for rows in slices(pc.list_value_length(id_lists).fill_null(0))
        )


@functools.lru_cache(maxsize=1)
def _get_vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def _validate_supported_components(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    checks = {
        "a model other than byte-level BPE": model["type"] != "BPE"
        or "ByteLevel" not in str(config["pre_tokenizer"]),
        "a decoder other than ByteLevel": config["decoder"]
        and config["decoder"]["type"] != "ByteLevel",
        "added tokens with white space or punctuation": any(
            re.search(r"[\s.,]", token["content"]) for token in added_tokens
        ),
        "added tokens that depend on their surroundings": any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ),
        "added tokens that are plain words": any(
            token["content"].isalpha() for token in added_tokens
        ),
        **{option: model.get(option) for option in unsupported_options},
    }
    unsupported = [name for name, present in checks.items() if present]
    if unsupported:
        raise ValueError(
            f"The tokenizer uses what is not supported: {', '.join(unsupported)}"
        )
