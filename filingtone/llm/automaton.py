"""An Aho-Corasick automaton (1975) over integer symbols, stored in flat arrays using 20 bytes per state."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_SYMBOL_BITS = 32
_LANE_SYMBOLS = 64


class Automaton(NamedTuple):
    """Multi-pattern matcher with states numbered breadth-first from the root (0). Patterns must not contain symbol 0.

    Each state stores its incoming edge as ``parent << 32 | symbol`` (which keeps the edges sorted), its failure link,
    its output link (the nearest accepting state on its failure chain, including itself, or 0) and its depth.
    """

    edges: np.ndarray
    failures: np.ndarray
    outputs: np.ndarray
    depths: np.ndarray

    @classmethod
    def build(
        cls, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "Automaton":
        """Build the automaton for the patterns in ``symbols`` given by ``starts`` and ``lengths``."""
        automaton, states = cls(
            np.zeros(1, np.int64), *np.zeros((3, 1), np.int32)
        ), np.zeros(len(starts), np.int64)
        for depth in range(1, lengths.max(initial=0) + 1):
            starts, states, lengths = (
                values[lengths >= depth] for values in (starts, states, lengths)
            )
            edges, inverse = np.unique(
                states << _SYMBOL_BITS | symbols[starts + depth - 1],
                return_inverse=True,
            )
            states, (parents, edge_symbols) = inverse + len(automaton.edges), np.divmod(
                edges, 1 << _SYMBOL_BITS
            )
            failures = automaton.advance(automaton.failures[parents], edge_symbols)
            outputs = automaton.outputs[failures]
            outputs[inverse[lengths == depth]] = states[lengths == depth]
            level = edges, failures, outputs, np.full(len(edges), depth, np.int32)
            automaton = cls(*map(np.concatenate, zip(automaton, level, strict=True)))
        return automaton

    def advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Transition each state on its symbol, following failure links. Falls back to the root if no edge matches."""
        next_states = np.zeros(len(states), np.int32)
        pending = np.flatnonzero(symbols)
        states = states[pending]
        while len(pending):
            edge_keys = states.astype(np.int64) << _SYMBOL_BITS | symbols[pending]
            children = np.searchsorted(self.edges, edge_keys, "right") - 1
            has_edge = self.edges[children] == edge_keys
            next_states[pending[has_edge]] = children[has_edge]
            needs_fallback = ~has_edge & (states > 0)
            pending = pending[needs_fallback]
            states = self.failures[states[needs_fallback]]
        return next_states

    def matches(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and lengths of all pattern matches, longest first for each end position.

        The input is split into lanes for a vectorized scan. Lanes overlap so that each warms up to the correct state.
        """
        overlap = int(self.depths[-1])
        padded = np.pad(symbols, (overlap, _LANE_SYMBOLS))
        lanes = np.ascontiguousarray(
            sliding_window_view(padded, overlap + _LANE_SYMBOLS)[::_LANE_SYMBOLS].T
        )
        states = np.zeros((len(lanes) + 1, lanes.shape[1]), np.int32)
        for step, column in enumerate(lanes):
            states[step + 1] = self.advance(states[step], column)
        outputs = self.outputs[states[overlap + 1 :].T.ravel()[: len(symbols)]]
        ends = np.arange(1, len(symbols) + 1)
        while outputs.any():
            outputs, ends = outputs[outputs > 0], ends[outputs > 0]
            yield ends - self.depths[outputs], self.depths[outputs]
            outputs = self.outputs[self.failures[outputs]]
