"""Linear-time byte-pair encoding (BPE) using backtracking instead of iterative merges.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own
text (Berglund and van der Merwe, 2023). The encoder therefore scans left to right, picks the longest
token compatible with the previous one, and backtracks if there is none. Dead-end positions are never
revisited, which keeps the work linear in the length of the text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

from pitwall.llm.batches import counts_to_offsets
from pitwall.llm.token_matcher import GAP, NO_TOKEN, TokenMatcher

# A full pair table would have billions of entries, so pairs are cached on demand in a prime-sized hash table.
_PAIR_CELLS = 2_097_143

# With this many words or fewer remaining, a vectorised step is slower than processing each word separately.
_FEW_WORDS = 64

_DEAD_END = -2


class BacktrackingEncoder:
    """Vectorised BPE encoder for batches of words.

    ``tokens`` maps each token's symbols to its id. ``merges`` lists (left, right, merged) id triples,
    highest priority first.
    """

    def __init__(
        self, tokens: Mapping[str, int], merges: Sequence[tuple[int, int, int]]
    ) -> None:
        self._size = max(tokens.values()) + 1
        self._never = len(merges)
        self._merge_ranks = {
            left * self._size + right: rank
            for rank, (left, right, _) in enumerate(merges)
        }
        self._origins = [(-1, NO_TOKEN, NO_TOKEN)] * self._size
        # Each cache entry packs the pair key with a compatibility flag in the lowest bit.
        self._pair_table = memoryview(np.full(_PAIR_CELLS, -1, np.int64))

        # A token whose own text encodes differently is unreachable: it can never appear in an encoding.
        reachable = {token for symbols, token in tokens.items() if len(symbols) == 1}
        for rank, (left, right, merged) in enumerate(merges):
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right, until=rank)
            ):
                self._origins[merged] = (rank, left, right)
                reachable.add(merged)
        self._matcher = TokenMatcher(
            {symbols: token for symbols, token in tokens.items() if token in reachable}
        )

    def encode(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-word offsets, identical to those of merge-based BPE.

        The words are consecutive segments of ``symbols`` with the given ``lengths``. Raises ``ValueError``
        on an out-of-vocabulary symbol.
        """
        longest_matches = self._matcher.longest(
            np.insert(symbols, lengths.cumsum(), GAP)
        )
        if np.count_nonzero(longest_matches == NO_TOKEN) > len(lengths):
            raise ValueError("The text has a symbol that the vocabulary lacks")
        # For each position, the token that ends there on the word's current path.
        backpointers = np.full(len(longest_matches), NO_TOKEN, np.int32)
        word_offsets = counts_to_offsets(lengths + 1)
        positions = word_offsets[:-1][lengths > 0]
        tokens = longest_matches[positions]
        while len(positions) > _FEW_WORDS:
            positions, tokens = self._step_together(
                positions, tokens, longest_matches, backpointers
            )
        for position, token in zip(positions.tolist(), tokens.tolist()):
            self._walk_alone(
                position, token, memoryview(longest_matches), memoryview(backpointers)
            )
        token_ends = np.flatnonzero(backpointers >= 0)
        return backpointers[token_ends], token_ends.searchsorted(word_offsets)

    def _step_together(
        self,
        positions: np.ndarray,
        tokens: np.ndarray,
        longest_matches: np.ndarray,
        backpointers: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one vectorised step of :meth:`_walk_alone` and return the next positions and tokens of unfinished words."""
        lengths = self._matcher.lengths
        prefixes = self._matcher.shorter
        previous = backpointers[positions]
        ends = positions + lengths.take(tokens)
        is_valid = (backpointers[ends] != _DEAD_END) & self._compatible(
            previous, tokens
        )
        accepted = np.flatnonzero(is_valid)
        backpointers[ends[accepted]] = tokens[accepted]
        positions = np.where(is_valid, ends, positions)
        tokens = np.where(is_valid, longest_matches[ends], prefixes.take(tokens))

        dead_ends = np.flatnonzero(~is_valid & (tokens == NO_TOKEN))
        backpointers[positions[dead_ends]] = _DEAD_END
        tokens[dead_ends] = previous[dead_ends]
        positions[dead_ends] -= lengths[previous[dead_ends]]
        active = np.flatnonzero(tokens != NO_TOKEN)
        return positions[active], tokens[active]

    def _walk_alone(
        self,
        position: int,
        token: int,
        longest_matches: memoryview,
        backpointers: memoryview,
    ) -> None:
        """Encode the rest of a single word, starting with candidate ``token`` at ``position``."""
        lengths = memoryview(self._matcher.lengths)
        prefixes = memoryview(self._matcher.shorter)
        while token != NO_TOKEN:
            previous = backpointers[position]
            end = position + lengths[token]
            if (
                backpointers[end] != _DEAD_END
                and self._cell((previous + 1) * self._size + token) & 1
            ):
                backpointers[end] = token
                position, token = end, longest_matches[end]
            elif prefixes[token] != NO_TOKEN:
                token = prefixes[token]
            else:
                backpointers[position] = _DEAD_END
                position = position - lengths[previous]
                token = previous

    def _compatible(self, previous: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        pairs = (previous + np.int64(1)) * self._size + tokens
        entries = np.asarray(self._pair_table)[pairs % len(self._pair_table)]
        cache_misses = np.flatnonzero(entries >> 1 != pairs)
        unique_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
        entries[cache_misses] = np.fromiter(
            map(self._cell, unique_pairs.tolist()), np.int64
        )[inverse]
        return (entries & 1).astype(bool)

    def _cell(self, pair: int) -> int:
        """Return the pair's cache entry, computing it on a miss. Any token is valid at the start of a word."""
        slot = pair % len(self._pair_table)
        if self._pair_table[slot] >> 1 != pair:
            left = pair // self._size - 1
            right = pair % self._size
            self._pair_table[slot] = 2 * pair + (
                left == NO_TOKEN or self._stay_apart(left, right, until=self._never)
            )
        return self._pair_table[slot]

    def _stay_apart(self, left: int, right: int, until: int) -> bool:
        """Check that no merge with a rank below ``until`` crosses the token boundary while the two tokens are built.

        Merges on both sides are undone in reverse order. On equal ranks, the leftmost merge applies first.
        """
        while self._merge_ranks.get(left * self._size + right, until) >= until:
            (left_rank, _, left_tail), (right_rank, right_head, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, until = left_tail, left_rank
            elif right_rank >= 0:
                right, until = right_head, right_rank + 1
            else:
                return True
        return False
