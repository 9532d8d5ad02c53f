"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.operators.joins import lookup, lookup_all
from foldwise.session import materialize_as_parquet


def find_local_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the edges ``(a, b)`` and the smallest node in each node's component."""
    nodes, edges = np.unique(np.stack([a, b]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, ancestors := roots[roots]):
            roots = ancestors
        edges = roots[edges]
    return nodes, nodes[roots]


def _resolve_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(batch_list).columns
        )
        yield pa.record_batch(
            list(find_local_components(*endpoints)), ["node", "component"]
        )


def connected_components(
    edges: DataFrame, max_edges_per_task: int = 1_000_000, iteration: int = 0
) -> DataFrame:
    """Return ``node, component`` for the edges ``a, b``. A component's id is one of its nodes.

    The first iteration merges every node into the ``b`` endpoint of one of its edges, so a star of
    any size centered on such an endpoint contracts to one node. Each later iteration merges every
    node into the neighbor that ranks first in a random order (Łącki, Mirrokni and Włodarczyk,
    2018), which leaves at most a constant fraction of the nodes. Once the contracted graph has no
    more than ``max_edges_per_task`` edges, it is resolved in a single task.
    """
    edges = materialize_as_parquet(
        edges.select("a", "b").where(F.col("a") != F.col("b")).distinct()
    )
    if iteration and edges.count() <= max_edges_per_task:
        return materialize_as_parquet(
            edges.coalesce(1).mapInArrow(
                _resolve_partition_components, "node bigint, component bigint"
            )
        )

    a, b = (
        F.struct(F.xxhash64(name, F.lit(iteration)), F.col(name).alias("id"))
        for name in "ab"
    )
    merge_target = F.least(a, b) if iteration else b
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), merge_target.alias("first")
    )
    merge_map = materialize_as_parquet(
        candidates.groupBy("node").agg(F.min("first")["id"].alias("merged"))
    )
    relabeled = lookup_all(
        edges, a=merge_map.toDF("a", "new_a"), b=merge_map.toDF("b", "new_b")
    )
    contracted = relabeled.select(
        F.least("new_a", "new_b"), F.greatest("new_a", "new_b")
    ).toDF("a", "b")
    merged_components = connected_components(
        contracted, max_edges_per_task, iteration + 1
    ).toDF("merged", "component")
    component = F.coalesce("component", "merged").alias("component")
    return materialize_as_parquet(
        lookup(merge_map, merged_components, "merged").select("node", component)
    )
