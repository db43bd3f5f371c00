"""Connected components: distributed on Spark for graphs of any size, and in memory for small graphs within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from mixlake.operators.frames import aggregate, project
from mixlake.operators.joins import lookup_join
from mixlake.session import IterativeMaterializer


def connected_components(edges: DataFrame) -> DataFrame:
    """Given ``(high, low)`` edges, return an edge from each non-root vertex to its component's root (the minimum ID).

    In each iteration, a vertex takes its minimum neighbour as parent. The vertex and its other lower neighbours are then
    linked to its grandparent, which halves path lengths. High-degree vertices are only ever aggregated or joined.
    """
    materializer = IterativeMaterializer()
    edges = materializer.store(edges)
    while True:
        parents = aggregate(edges, ["high"], parent="min(low)")
        with_ancestors = lookup_join(
            lookup_join(edges, parents, ["high"]),
            parents.toDF("parent", "grandparent"),
            ["parent"],
        )
        rewired_edges = project(
            with_ancestors,
            high="if(low = parent, high, low)",
            low="coalesce(grandparent, parent)",
            changed="low != parent OR grandparent IS NOT NULL",
        )
        next_edges = materializer.store(
            aggregate(rewired_edges, ["high", "low"], changed="bool_or(changed)")
        )
        edges = next_edges.drop("changed")
        if not next_edges.filter("changed").count():
            return edges


def dense_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each vertex of a symmetric boolean adjacency matrix with the minimum index in its component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = (
            np.where(adjacency, labels, labels[:, None]).min(axis=1).clip(max=labels)
        )
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
