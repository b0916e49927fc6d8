"""Find the longest token starting at each position of a text, using an Aho-Corasick automaton (1975).

The automaton stores the tokens reversed and scans from right to left. Its state depends only on the
last few symbols, so the text is split into overlapping lanes that all advance in one vectorised step.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from pitwall.llm.batches import counts_to_offsets

NO_TOKEN = -1

# Word separator: a symbol that appears in no token.
GAP = 0xFFFF

# An edge is encoded as state * _EDGES_PER_STATE + symbol. An odd multiplier spreads the keys across the hash table.
_EDGES_PER_STATE = GAP + 2
_ROOT_STATE = 0
_SYMBOLS_PER_LANE = 192

# Transitions from every state are precomputed for this many of the vocabulary's most common symbols.
_NUM_COMMON_SYMBOLS = 63
_RARE_SYMBOL = -1


def words_to_symbols(words: Collection[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated characters of the words as 16-bit symbols, and the length of each word."""
    return np.frombuffer("".join(words).encode("utf-16-le"), "<u2"), np.fromiter(
        map(len, words), np.int64, len(words)
    )


class TokenMatcher:
    """Matches text against ``tokens``, a mapping from symbol strings to token ids.

    Indexed by token id, ``lengths`` holds the length in symbols and ``shorter`` the longest proper prefix that is a token.
    """

    def __init__(self, tokens: Mapping[str, int]) -> None:
        token_ids, (symbols, lengths) = np.fromiter(
            tokens.values(), np.int32
        ), words_to_symbols(tokens)
        self._reach = int(lengths.max())
        end_offsets = counts_to_offsets(lengths)[1:]

        # States are numbered in breadth-first order, so edge n leads to state n + 1.
        states = np.full(len(token_ids), _ROOT_STATE)
        levels = []
        num_states = 1
        for depth in range(1, self._reach + 1):
            active = np.flatnonzero(lengths >= depth)
            edge_keys = (
                states[active] * _EDGES_PER_STATE + symbols[end_offsets[active] - depth]
            )
            edges, edge_indices = np.unique(edge_keys, return_inverse=True)
            states[active] = num_states + edge_indices
            levels.append((slice(num_states, num_states + len(edges)), edges))
            num_states += len(edges)
        self._edges = pd.Index(np.concatenate([edges for _, edges in levels]))

        self._fallbacks = np.full(num_states, _ROOT_STATE)
        self._matches = np.full(num_states, NO_TOKEN, np.int32)
        self._matches[states] = token_ids
        for level, edges in levels[1:]:
            parents, edge_symbols = np.divmod(edges, _EDGES_PER_STATE)
            self._fallbacks[level] = self._follow_edges(
                self._fallbacks[parents], edge_symbols
            )
            direct_matches = self._matches[level]
            self._matches[level] = np.where(
                direct_matches == NO_TOKEN,
                self._matches[self._fallbacks[level]],
                direct_matches,
            )
        self._columns, self._moves = self._tabulate(
            np.argsort(-np.bincount(symbols))[:_NUM_COMMON_SYMBOLS], levels
        )

        self.lengths = np.zeros(token_ids.max() + 1, np.int32)
        self.shorter = np.full(token_ids.max() + 1, NO_TOKEN, np.int32)
        self.lengths[token_ids], self.shorter[token_ids] = (
            lengths,
            self._matches[self._fallbacks[states]],
        )

    def longest(self, text: np.ndarray) -> np.ndarray:
        """Return the id of the longest token starting at each position of ``text``, or ``NO_TOKEN`` if none does."""
        lane_width = min(max(len(text), 1), _SYMBOLS_PER_LANE)
        num_lanes = max(math.ceil(len(text) / lane_width), 1)
        overlap = self._reach if num_lanes > 1 else 0
        padded = np.pad(
            text, (0, num_lanes * lane_width + overlap - len(text)), constant_values=GAP
        )
        lane_symbols = sliding_window_view(padded, lane_width + overlap)[
            ::lane_width
        ].T.copy()
        states = np.full(num_lanes, _ROOT_STATE)
        lane_matches = np.empty(lane_symbols.shape, np.int32)
        for symbols, matches in zip(lane_symbols[::-1], lane_matches[::-1]):
            states = self._step(states, symbols)
            matches[:] = self._matches[states]
        return lane_matches[:lane_width].T.ravel()[: len(text)]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        columns = self._columns.take(symbols)
        next_states = self._moves.take(states * self._moves.shape[1] + columns).astype(
            np.int64
        )
        rare_indices = np.flatnonzero(columns == _RARE_SYMBOL)
        if len(rare_indices):
            next_states[rare_indices] = self._follow_edges(
                states[rare_indices], symbols[rare_indices]
            )
        return next_states

    def _follow_edges(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = self._edges.get_indexer(states * _EDGES_PER_STATE + symbols) + 1
        unmatched = np.flatnonzero(
            (next_states == _ROOT_STATE) & (states != _ROOT_STATE)
        )
        if len(unmatched):
            next_states[unmatched] = self._follow_edges(
                self._fallbacks[states[unmatched]], symbols[unmatched]
            )
        return next_states

    def _tabulate(
        self, common_symbols: np.ndarray, levels: list[tuple[slice, np.ndarray]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build the symbol-to-column lookup and the state-by-column transition table. ``GAP`` leads to the root."""
        columns = np.full(GAP + 1, _RARE_SYMBOL)
        columns[[*common_symbols, GAP]] = np.arange(len(common_symbols) + 1)
        transitions = np.full(
            (len(self._fallbacks), len(common_symbols) + 1), _ROOT_STATE, np.int32
        )
        parents, edge_symbols = np.divmod(self._edges.to_numpy(), _EDGES_PER_STATE)
        common_edges = np.flatnonzero(columns[edge_symbols] != _RARE_SYMBOL)
        transitions[parents[common_edges], columns[edge_symbols[common_edges]]] = (
            common_edges + 1
        )
        for level, _ in levels:
            transitions[level] = np.where(
                transitions[level] == _ROOT_STATE,
                transitions[self._fallbacks[level]],
                transitions[level],
            )
        return columns, transitions
