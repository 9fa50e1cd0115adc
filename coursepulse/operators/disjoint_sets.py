"""Vectorized union-find for computing connected components within a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def union_sets(parent: np.ndarray, sources: np.ndarray, targets: np.ndarray) -> None:
    """Merge the sets of ``sources[i]`` and ``targets[i]`` for every ``i``.

    ``parent`` starts as ``arange(n)`` and is updated in place. After each call it maps every node
    to its root, the smallest member of its set.
    """
    while (unmerged := parent[sources] != parent[targets]).any():
        sources = parent[sources[unmerged]]
        targets = parent[targets[unmerged]]
        np.minimum.at(
            parent, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while not np.array_equal(grandparent := parent[parent], parent):
            parent[:] = grandparent


def leaders_of_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each ``node`` of the (``source``, ``target``) edges to its component's smallest node."""
    if edges := [np.column_stack(batch.columns) for batch in batches]:
        nodes, endpoints = np.unique(
            np.concatenate(edges, dtype=np.int64).ravel(), return_inverse=True
        )
        parent = np.arange(len(nodes))
        union_sets(parent, endpoints[0::2], endpoints[1::2])
        yield pa.record_batch({"node": nodes, "leader": nodes[parent]})
