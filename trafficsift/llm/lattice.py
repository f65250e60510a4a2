"""Marginalize over all segmentations of words into subword pieces, in log space."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from trafficsift.llm.arrays import changes, flatten_bytes, parent_indices


class PieceTrie:
    """Byte trie for matching pieces. Serialized as an edge list and expanded lazily in tasks."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = sorted(
            {piece[:n] for piece in pieces for n in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._edges = np.array(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self._piece_at = np.full(len(nodes), -1, np.int32)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
        self._children = None

    def occurrences(
        self, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, length and piece id of every match in ``data``.

        A piece may contain a space only as its first byte.
        """
        if self._children is None:
            n_nodes = len(self._piece_at)
            self._children = np.zeros(n_nodes << 8, np.min_scalar_type(n_nodes))
            self._children[self._edges] = np.arange(1, n_nodes)
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        matches = []
        data = np.append(data, np.uint8(ord(" ")))
        while not matches or len(starts):
            nodes = self._children[nodes << 8 | data[starts + len(matches)]]
            active = np.flatnonzero(nodes)
            starts = starts[active]
            nodes = nodes[active].astype(np.int64)
            pieces = self._piece_at[nodes]
            terminal = np.flatnonzero(pieces >= 0)
            matches.append(
                (
                    starts[terminal],
                    np.full(len(terminal), len(matches) + 1),
                    pieces[terminal],
                )
            )
        return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """Lattice over space-prefixed words, with a state per byte boundary and an arc per piece."""

    def __init__(self, words: pa.Array, trie: PieceTrie, log_probabilities: np.ndarray):
        data, offsets = flatten_bytes(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        starts, lengths, pieces = trie.occurrences(data)
        word_indices = parent_indices(offsets)

        depths = np.arange(len(data)) - offsets[word_indices]
        depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))[starts]
        order = np.argsort(depths, kind="stable")
        step_offsets = [*np.flatnonzero(changes(depths[order])).tolist(), len(order)]
        self._steps = list(pairwise(step_offsets))

        starts = starts[order]
        self._pieces = pieces[order]
        self._words = word_indices[starts]
        self._from = starts + self._words
        self._to = self._from + lengths[order]
        self._weights = log_probabilities[self._pieces]
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = self._first + np.diff(offsets)
        self._n_states = len(data) + len(words)
        self._n_pieces = len(log_probabilities)

    def log_marginals(self) -> np.ndarray:
        """Return each word's log probability, marginalized over its segmentations."""
        return self._forward()[self._last]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute each piece's expected count with the forward-backward algorithm."""
        forward = self._forward()
        backward = self._sweep(self._last, self._to, self._from, self._steps[::-1])
        arc_log_probs = forward[self._from] + self._weights + backward[self._to]
        arc_counts = np.exp(
            arc_log_probs + (np.log(word_counts) - forward[self._last])[self._words]
        )
        return np.bincount(self._pieces, arc_counts, self._n_pieces)

    def _forward(self) -> np.ndarray:
        return self._sweep(self._first, self._from, self._to, self._steps)

    def _sweep(
        self,
        initial_states: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: list[tuple],
    ) -> np.ndarray:
        """Propagate log probabilities, batching arcs by their start offset within each word."""
        totals = np.full(self._n_states, -np.inf)
        totals[initial_states] = 0
        for start, end in steps:
            np.logaddexp.at(
                totals,
                targets[start:end],
                totals[sources[start:end]] + self._weights[start:end],
            )
        return totals
