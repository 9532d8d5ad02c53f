"""Lloyd's k-means on a ``features`` column, fitting multiple centroid sets in shared scans."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.hashing import UNIFORM_BITS, uniform_bits
from foldwise.operators.batches import to_matrix, sum_over_batches
from foldwise.operators.geometry import nearest_centroid


class Clustering(NamedTuple):
    """A k-means result: the centroids, one per row, and the within-cluster sum of squares."""

    centres: np.ndarray
    cost: float


def choose_initial_centroids(points_df: DataFrame, n: int, seed: int = 0) -> np.ndarray:
    """Return the ``n`` distinct points with the lowest hashes, or all of them if fewer exist."""
    # Hash at single precision so that floating-point noise in the features does not affect it.
    unit_hash = (
        uniform_bits(F.lit(seed), F.col("features").cast("array<float>"))
        / 2**UNIFORM_BITS
    )
    hashed_df = points_df.select(unit_hash.alias("lot"), "features")
    # Hashes are uniform, so the lowest n are below this cutoff unless most points are duplicates.
    cutoff = 8 * n / max(points_df.count(), 1)
    while True:
        lowest_df = (
            hashed_df.where(F.col("lot") < cutoff)
            .dropDuplicates(["lot"])
            .orderBy("lot")
            .limit(n)
        )
        centroids = [row["features"] for row in lowest_df.collect()]
        if len(centroids) == n or cutoff >= 1:
            return np.array(centroids)
        cutoff *= 64


def run_lloyd(
    points_df: DataFrame,
    initial_centroids: Sequence[np.ndarray],
    max_iterations: int,
    tolerance: float = 0.0,
) -> list[Clustering]:
    """Iterate on each centroid set until its relative cost improvement is at most ``tolerance``."""
    points_df = points_df.select("features")
    fits = [Clustering(centroids, np.inf) for centroids in initial_centroids]
    unconverged = list(range(len(fits)))
    for _ in range(max_iterations):
        if not unconverged:
            break
        updates = dict(
            zip(unconverged, _step(points_df, [fits[i].centres for i in unconverged]))
        )
        unconverged = [
            i for i in unconverged if updates[i].cost * (1 + tolerance) < fits[i].cost
        ]
        fits = [updates.get(i, fit) for i, fit in enumerate(fits)]
    return fits


def _step(
    points_df: DataFrame, centroid_sets: Sequence[np.ndarray]
) -> list[Clustering]:
    """Update every centroid to its cluster mean in one scan. Empty clusters keep their centroid."""
    end_offsets = np.cumsum([len(centroids) for centroids in centroid_sets])

    def compute_cluster_sums(batch: pa.RecordBatch) -> np.ndarray:
        vectors = to_matrix(batch["features"])
        columns = [
            *np.ascontiguousarray(vectors.T),
            np.square(vectors).sum(axis=1),
            None,
        ]
        sums = []
        for centroids in centroid_sets:
            assignments = nearest_centroid(vectors, centroids)
            sums.append(
                [np.bincount(assignments, values, len(centroids)) for values in columns]
            )
        return np.hstack(sums).T

    shape = end_offsets[-1], centroid_sets[0].shape[1] + 2
    totals = sum_over_batches(points_df, compute_cluster_sums, shape)
    updated_fits = []
    for centroids, stats in zip(centroid_sets, np.split(totals, end_offsets[:-1])):
        sums, squared_norms, counts = stats[:, :-2], stats[:, -2], stats[:, -1:]
        means = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
        updated_fits.append(
            Clustering(means, max(squared_norms.sum() - (means * sums).sum(), 0.0))
        )
    return updated_fits
