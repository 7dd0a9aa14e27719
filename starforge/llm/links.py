"""Compute connected components from an edge list of verified pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.graph import connected_components
from starforge.runtime import checkpoint_with_metrics

# Number of edges each task merges in memory, which takes about 100 MB.
EDGES_PER_TASK = 1_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `group`, the minimum node ID in its component.

    Each task first contracts its partition to star graphs. Iterative joins are then only needed to
    merge components that span partitions.
    """
    edges, metrics = checkpoint_with_metrics(edges, count=F.count("*"))
    num_partitions = metrics["count"] // EDGES_PER_TASK + 1
    stars = edges.repartition(num_partitions).mapInArrow(
        _contract_to_stars, "node bigint, group bigint"
    )
    return (
        stars
        if num_partitions == 1
        else connected_components(stars).selectExpr("node", "component AS group")
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [np.zeros((2, 0), np.int64), *(np.stack(batch.columns) for batch in batches)]
    )
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while np.ptp(roots := parent[endpoints.reshape(2, -1)], axis=0).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    yield pa.record_batch({"node": nodes, "group": nodes[parent]})
