"""Local and distributed connected components for graphs with integer node IDs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hubbub.llm.batches import Batches
from hubbub.operators.graphs import connected_components
from hubbub.scratch import stored_size

_STORED_BYTES_FOR_A_TASK = 4 * 2**20


def union_components(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the labels after adding edges from ``src`` to ``dst``. A label is its component's minimum row index."""
    labels = labels.copy()
    while (needs_merge := labels[src] != labels[dst]).any():
        src = labels[src[needs_merge]]
        dst = labels[dst[needs_merge]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != (parent_labels := labels[labels])).any():
            labels = parent_labels
    return labels


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum node ID in its component as ``group``.

    ``edges`` must be a table of ``src`` and ``dst`` that has been written to storage. Edges are contracted by iterative
    joins, unless their stored size is small enough for a single task.
    """
    if stored_size(edges) > _STORED_BYTES_FOR_A_TASK:
        return connected_components(edges).drop("size")

    def label_components(batches: Batches) -> Batches:
        edge_arrays = [
            np.column_stack([batch["src"], batch["dst"]]) for batch in batches
        ]
        if edge_arrays:
            nodes, indices = np.unique(np.concatenate(edge_arrays), return_inverse=True)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "group": nodes[union_components(np.arange(len(nodes)), *indices.T)],
                }
            )

    return edges.coalesce(1).mapInArrow(label_components, "node long, group long")
