"""Jaccard similarity join of sorted sets in a single trie traversal, run on one tile of candidates within a task."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from math import inf

import numpy as np

# Non-branching paths are compressed into edges of up to this length. Pruning bounds are checked after each edge.
_EDGE_LENGTH = 256


@dataclass
class _Node:
    edge: np.ndarray
    longest_rest: int = 0
    smallest_size: float = inf
    children: dict = field(default_factory=dict)
    sets_ending_here: list = field(default_factory=list)

    def split(self, length: int) -> "_Node":
        """Split this node's edge and return a new parent holding its first `length` elements."""
        prefix, self.edge = self.edge[:length], self.edge[length:]
        return _Node(
            prefix,
            self.longest_rest + len(self.edge),
            self.smallest_size,
            {self.edge[0]: self},
        )


class PrefixTree:
    """A compressed trie of sets of small non-negative integers, each sorted in ascending order.

    A set's size may also count omitted elements that occur in no other set.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self._root = _Node(np.empty(0, np.int64))
        self._sizes = sizes
        for set_id, elements in enumerate(sets):
            self._insert(set_id, elements)

    def join(
        self,
        probes: Sequence[np.ndarray],
        probe_sizes: np.ndarray,
        min_percent: int,
        allowed_first: np.ndarray,
    ) -> np.ndarray:
        """Return a boolean matrix of stored sets by probes, true where Jaccard similarity is at least `min_percent`.

        All probes traverse the trie together, and the overlap computed on an edge is reused for every set below
        it. A probe is pruned from a subtree when its overlap, plus the shorter of its own suffix and the subtree's
        longest suffix, is less than even the smallest set there requires. It is also pruned if the `allowed_first`
        mask is false for the first common element, because another tile reports those pairs.
        """
        lengths = np.array([len(probe) for probe in probes])
        probe_ids = np.repeat(np.arange(len(probes)), lengths)
        elements = np.concatenate(probes)
        membership = np.zeros((len(allowed_first), len(probes)), bool)
        membership[elements, probe_ids] = True
        sorted_keys = probe_ids * len(allowed_first) + elements
        ends = np.cumsum(lengths)

        def meets_threshold(
            overlap: np.ndarray, active: np.ndarray, set_size: float
        ) -> np.ndarray:
            return (100 + min_percent) * overlap >= min_percent * (
                probe_sizes[active] + set_size
            )

        is_similar = np.zeros((len(self._sizes), len(probes)), bool)
        stack = [
            (child, np.arange(len(probes)), np.zeros_like(lengths))
            for child in self._root.children.values()
        ]
        while stack:
            node, active, prev_overlap = stack.pop()
            matches = membership[node.edge]
            overlap = prev_overlap + matches.sum(axis=0, dtype=np.int16)[active]
            remaining = ends[active] - np.searchsorted(
                sorted_keys, active * len(allowed_first) + node.edge[-1], "right"
            )
            is_viable = meets_threshold(
                overlap + np.minimum(remaining, node.longest_rest),
                active,
                node.smallest_size,
            )
            newly_matched = np.flatnonzero(
                is_viable & (prev_overlap == 0) & (overlap > 0)
            )
            is_viable[newly_matched] = allowed_first[
                node.edge[matches[:, active[newly_matched]].argmax(axis=0)]
            ]
            active, overlap = active[is_viable], overlap[is_viable]
            if len(active):
                for set_id in node.sets_ending_here:
                    is_similar[set_id, active] = meets_threshold(
                        overlap, active, self._sizes[set_id]
                    )
                stack += [(child, active, overlap) for child in node.children.values()]
        return is_similar

    def _insert(self, set_id: int, suffix: np.ndarray) -> None:
        node = self._root
        while True:
            node.longest_rest = max(node.longest_rest, len(suffix))
            node.smallest_size = min(node.smallest_size, self._sizes[set_id])
            if not len(suffix):
                node.sets_ending_here.append(set_id)
                return
            child = node.children.get(suffix[0]) or _Node(suffix[:_EDGE_LENGTH])
            prefix_length = _common_prefix_length(child.edge, suffix)
            node.children[suffix[0]] = (
                child.split(prefix_length) if prefix_length < len(child.edge) else child
            )
            node = node.children[suffix[0]]
            suffix = suffix[prefix_length:]


def _common_prefix_length(edge: np.ndarray, suffix: np.ndarray) -> int:
    mismatches = edge[: len(suffix)] != suffix[: len(edge)]
    return int(mismatches.argmax()) if mismatches.any() else len(mismatches)
