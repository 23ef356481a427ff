"""Brute-force reference implementation for testing the near-duplicate operators."""

import numpy as np


def compute_degrees_and_components(adjacency: np.ndarray) -> list[tuple[int, int, int]]:
    """Return (node ID, degree, component ID) for each node of a symmetric adjacency matrix.

    Nodes are numbered from 0, and each connected component is identified by its smallest node ID.
    """
    adjacency = adjacency & ~np.eye(len(adjacency), dtype=bool)
    component_ids = np.arange(len(adjacency))
    while (
        (
            updated_ids := np.where(
                adjacency, component_ids, component_ids[:, None]
            ).min(axis=1)
        )
        < component_ids
    ).any():
        component_ids = updated_ids
    return list(
        zip(
            range(len(adjacency)),
            adjacency.sum(axis=1).tolist(),
            component_ids.tolist(),
        )
    )
