"""Vectorised forward-backward sums over all segmentations of words under a fixed subword vocabulary."""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyhouse.llm.batches import (
    binary_array,
    byte_view,
    positions_within_runs,
    run_starts,
)


class Vocabulary:
    """A byte-level trie of subword pieces. All single bytes are included as a fallback so any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = list(
            dict.fromkeys(
                [*filter(None, pieces), *(bytes([byte]) for byte in range(256))]
            )
        )
        states = {b"": 0}
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                states.setdefault(piece[:end], len(states))
        self._steps = pd.Index(
            [states[prefix[:-1]] * 256 + prefix[-1] for prefix in states if prefix]
        )
        self._piece_at = np.full(len(states), -1)
        self._piece_at[[states[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        self._is_bridged = np.zeros((256, 256), bool)
        self._is_bridged.flat[
            [int.from_bytes(prefix[-2:], "big") for prefix in states if len(prefix) > 1]
        ] = True

    def cut_apart(self, words: pa.Array, max_bytes: int) -> tuple[np.ndarray, pa.Array]:
        """Split words into chunks of up to roughly `max_bytes`. Return each chunk's word index, and the chunks.

        Splits fall only between bytes that are never adjacent in a piece, so they are boundaries in every segmentation.
        """
        offsets, data = byte_view(words)
        safe_splits = 1 + np.flatnonzero(~self._is_bridged[data[:-1], data[1:]])
        boundaries = np.union1d(
            offsets, safe_splits[run_starts(safe_splits // max_bytes)]
        )
        return np.searchsorted(offsets, boundaries[:-1], "right") - 1, binary_array(
            boundaries, data
        )

    def occurrences(self, offsets: np.ndarray, data: np.ndarray) -> list[np.ndarray]:
        """Return the start offset, end offset and piece id of every vocabulary match within a word."""
        word_end = np.repeat(offsets[1:], np.diff(offsets))
        start = end = np.arange(len(data))
        state, matches = np.zeros_like(start), []
        while len(start):
            state = self._steps.get_indexer(state * 256 + data[end]) + 1
            end, piece = end + 1, self._piece_at[state]
            matched = np.flatnonzero(piece >= 0)
            matches.append((start[matched], end[matched], piece[matched]))
            active = np.flatnonzero((state > 0) & (end < word_end[start]))
            start = start[active]
            end = end[active]
            state = state[active]
        return [np.concatenate(column) for column in zip(*matches)]


class Lattice:
    """A segmentation lattice for a batch of non-empty words, with a node per byte boundary and an edge per piece.

    The lattice splits into independent spans at positions that no piece crosses. All spans are processed in
    parallel, so even text without spaces takes few steps.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        offsets, data = byte_view(words)
        start, end, self._piece = vocabulary.occurrences(offsets, data)
        max_end = np.zeros(len(data) + 1, np.int64)
        np.maximum.at(max_end, start + 1, end)
        boundaries = np.flatnonzero(
            np.maximum.accumulate(max_end) <= np.arange(len(max_end))
        )
        spans = np.arange(len(boundaries) - 1)
        lengths = np.diff(boundaries)
        self._span = np.repeat(spans, lengths)[start]
        self._source, self._target = start + self._span, end + self._span
        self._depth = positions_within_runs(lengths + 1)
        self._last_node = boundaries[1:] + spans
        self._first_span = np.searchsorted(boundaries, offsets)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute (word, model) log-likelihoods from (piece, model) log probabilities with the forward algorithm."""
        return np.add.reduceat(
            self._forward(log_probs)[self._last_node], self._first_span[:-1]
        )

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count in the words under one model with the forward-backward algorithm."""
        model = log_probs[:, None]
        distance_to_end = self._last_node[self._span] - self._source
        forward = self._forward(model)[:, 0]
        backward = self._sweep(model, self._target, self._source, distance_to_end)[:, 0]
        edge_scores = (
            forward[self._source] + log_probs[self._piece] + backward[self._target]
        )
        edge_posteriors = np.exp(edge_scores - forward[self._last_node][self._span])
        span_counts = np.repeat(word_counts, np.diff(self._first_span))
        return np.bincount(
            self._piece, edge_posteriors * span_counts[self._span], len(log_probs)
        )

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        return self._sweep(
            log_probs, self._source, self._target, self._depth[self._target]
        )

    def _sweep(
        self,
        log_probs: np.ndarray,
        source: np.ndarray,
        target: np.ndarray,
        step: np.ndarray,
    ) -> np.ndarray:
        """Return the log of the total probability of all paths into each node, processing edges in `step` order."""
        order = np.argsort(step * len(self._depth) + target)
        source = source[order]
        target = target[order]
        piece = self._piece[order]
        node_scores = np.zeros((len(self._depth), log_probs.shape[1]))
        for start, end in pairwise([*run_starts(step[order]), len(order)]):
            path_scores = node_scores.take(source[start:end], 0) + log_probs.take(
                piece[start:end], 0
            )
            node_starts = run_starts(target[start:end])
            node_scores[target[start + node_starts]] = np.logaddexp.reduceat(
                path_scores, node_starts
            )
        return node_scores
