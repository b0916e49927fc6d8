"""A byte-level BPE vocabulary at work inside a task: texts to ids, and ids to texts."""

from __future__ import annotations

import functools
import json
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from pitwall.llm.backtracking import BacktrackingEncoder
from pitwall.llm.batches import (
    to_bytes_array,
    build_binary_array,
    get_bytes_and_offsets,
    counts_to_offsets,
)
from pitwall.llm.token_matcher import words_to_symbols

# Scan for word boundaries in blocks that fit in the CPU cache.
_SCAN_BYTES = 1 << 17

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_CODEPOINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES), start=0x100)
)

# Plain letters are unchanged by Unicode normalisation and have a single-character lowercase form.
_PLAIN_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿА-я]"
_PLAIN_LETTERS = "".join(
    re.findall(_PLAIN_LETTER_PATTERN, "".join(map(chr, range(0x500))))
)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = b"\x80\x81\x9a\xc2"

# Punctuation that often follows a word directly.
_BOUNDARY_PUNCTUATION = '.,!?;:")]*#$%&'

# Symbols above the 256 byte values represent end-of-word bytes, followed by the special tokens.
_END_MARK, _FIRST_SPECIAL = 0x100, 0x200


class Vocabulary:
    """Encoding and decoding lookup tables built from a ``tokenizer.json``.

    The tokenizers library applies the configured normaliser and pre-tokenizer. All BPE merges are done
    by :class:`BacktrackingEncoder`, using one symbol per byte; if the vocabulary has an end-of-word suffix,
    a word's last byte gets a distinct symbol.
    """

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        model = config["model"]
        vocab = model["vocab"]
        self._suffix = model["end_of_word_suffix"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special_symbols = {
            token: chr(symbol)
            for symbol, token in enumerate(special_tokens, _FIRST_SPECIAL)
        }
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        preprocessor = tokenizers.Tokenizer.from_str(
            json.dumps({**config, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalise = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        self._drops_space, self._lowers = self._habits()
        strips_all_whitespace = self._pieces(f"{string.whitespace}a") == ["a"]
        self._plain_word = f"^{'[[:space:]]*' if strips_all_whitespace else ' ?'}{_PLAIN_LETTER_PATTERN}+$"
        delimiters = (
            char
            for char in _BOUNDARY_PUNCTUATION
            if char not in "".join(special_tokens)
            and self._pieces(f"a{char}") == ["a", char]
        )
        self._is_stop = _byte_mask("".join(delimiters).encode())

        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merger = BacktrackingEncoder(
            {self._token_symbols(token): token_id for token, token_id in vocab.items()}
            | {
                symbol: special_tokens[token]
                for token, symbol in self._special_symbols.items()
            },
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merge_pairs
            ],
        )

        # Without a decoder, the tokenizers library joins the raw tokens with spaces.
        self._separator = b"" if config["decoder"] else b" "
        bytes_by_id = {
            token_id: (
                token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
                if config["decoder"]
                else token.encode()
            )
            for token, token_id in vocab.items()
        } | {token_id: token.encode() for token, token_id in special_tokens.items()}
        self._offset_table = pa.array(
            [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 1)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text. Each distinct word is encoded once, then gathered by index."""
        data, text_offsets = get_bytes_and_offsets(texts)
        word_offsets = _find_word_boundaries(data, text_offsets, self._is_stop)
        words = build_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = get_bytes_and_offsets(
            self._encode_words(words.dictionary.cast(pa.string())).take(words.indices)
        )
        pa.default_memory_pool().release_unused()
        return pa.ListArray.from_arrays(
            id_offsets[word_offsets.searchsorted(text_offsets)] // 4, ids.view(np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of IDs by offset lookup in a single buffer of all tokens. Unknown IDs are skipped."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._offset_table))
        )
        tokens = self._offset_table.take(pc.if_else(in_range, flat_ids, None))
        offsets = np.append(
            0, pc.list_value_length(ids).fill_null(0).to_numpy().cumsum()
        )
        if tokens.null_count:
            offsets = (
                pc.indices_nonzero(tokens.is_valid()).to_numpy().searchsorted(offsets)
            )
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in to_bytes_array(joined)],
            pa.string(),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's 32-bit token IDs. Plain words are already a single piece and skip the pre-tokenizer."""
        is_plain = pc.match_substring_regex(words, self._plain_word).to_numpy(
            zero_copy_only=False
        )
        plain_words = words.filter(is_plain)
        plain_words = (
            pc.ascii_ltrim_whitespace(plain_words) if self._drops_space else plain_words
        )
        plain_words = (
            pc.utf8_lower(plain_words) if self._lowers else plain_words
        ).dictionary_encode()
        plain_symbols, plain_offsets = get_bytes_and_offsets(plain_words.dictionary)
        plain_symbols = plain_symbols.astype(np.uint16)
        if self._suffix:
            plain_symbols[plain_offsets[1:] - 1] += _END_MARK

        split_words = [
            self._marked_pieces(word.decode())
            for word in to_bytes_array(words.filter(~is_plain))
        ]
        symbols, lengths = words_to_symbols(
            [piece for pieces in split_words for piece in pieces]
        )
        ids, offsets = self._merger.encode(
            np.append(plain_symbols, symbols),
            np.append(np.diff(plain_offsets), lengths),
        )
        piece_counts = np.append(
            np.ones(len(plain_words.dictionary), np.int64),
            np.fromiter(map(len, split_words), np.int64),
        )
        indices = np.empty(len(words), np.int64)
        indices[is_plain], indices[~is_plain] = plain_words.indices.to_numpy(), len(
            plain_words.dictionary
        ) + np.arange(len(split_words))
        return (
            build_binary_array(ids, offsets[counts_to_offsets(piece_counts)])
            .cast(pa.large_binary())
            .take(indices)
        )

    def _marked_pieces(self, word: str) -> list[str]:
        pieces = []
        for part in self._around_special.split(word):
            if part in self._special_symbols:
                pieces.append(self._special_symbols[part])
            else:
                pieces.extend(
                    map(_add_end_of_word_marker, self._pieces(part))
                    if self._suffix
                    else self._pieces(part)
                )
        return pieces

    def _pieces(self, text: str) -> list[str]:
        return [
            piece.translate(_CODEPOINT_TO_BYTE)
            for piece, _ in self._split(self._normalise(text))
        ]

    def _token_symbols(self, token: str) -> str:
        if self._suffix and token.endswith(self._suffix):
            return _add_end_of_word_marker(
                token.removesuffix(self._suffix).translate(_CODEPOINT_TO_BYTE)
            )
        return token.translate(_CODEPOINT_TO_BYTE)

    def _habits(self) -> tuple[bool, bool]:
        """Detect whether preprocessing strips a plain word's leading space and whether it lowercases the word."""
        letters = _PLAIN_LETTERS
        pieces = [
            piece.encode("latin-1").decode()
            for piece in self._pieces(f"{letters}, {letters}.")
        ]
        for space in (" ", ""):
            for word in (letters, letters.lower()):
                if pieces == [word, ",", space + word, "."]:
                    return not space, word != letters
        raise ValueError(
            "The tokenizer must split texts into words at white space and punctuation"
        )


def _add_end_of_word_marker(symbols: str) -> str:
    return symbols[:-1] + chr(_END_MARK + ord(symbols[-1]))


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


@functools.cache
def _build_letter_end_table() -> np.ndarray:
    """Build a lookup table indicating whether each byte pair ends a plain letter."""
    is_letter_end = np.zeros((256, 256), bool)
    for *lead_bytes, last_byte in map(str.encode, _PLAIN_LETTERS):
        is_letter_end[lead_bytes or slice(None), last_byte] = True
    return is_letter_end


def _find_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, is_delimiter: np.ndarray
) -> np.ndarray:
    """Return byte offsets that no token spans: where whitespace starts, and between a plain letter and a delimiter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    for start in range(0, len(data), _SCAN_BYTES):
        block = data[start : start + _SCAN_BYTES + 2]
        is_space = (block == 0x20) | ((block >= 0x09) & (block <= 0x0D))
        maybe_multibyte_space = np.logical_or.reduce(
            [block == byte for byte in _MULTIBYTE_SPACE_BYTES]
        )
        is_boundary[start + 2 : start + len(block)] |= (
            is_space[2:] & ~is_space[1:-1] & ~maybe_multibyte_space[:-2]
        )
        delimiter_idx = np.flatnonzero(is_delimiter.take(block[2:]))
        is_boundary[
            start
            + 2
            + delimiter_idx[
                _build_letter_end_table()[
                    block[delimiter_idx], block[delimiter_idx + 1]
                ]
            ]
        ] = True
    return np.flatnonzero(is_boundary)
