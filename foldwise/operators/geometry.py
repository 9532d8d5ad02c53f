"""Pairwise distances between two sets of vectors, computed within a task using matrix products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Sized so that each block of distances fits in the CPU cache.
_MAX_BLOCK_BYTES = 1 << 20
_PIVOT_REFINEMENTS = 3


def squared_distances(
    a: np.ndarray, b: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices of ``a`` with their squared distances to every row of ``b``.

    The distances are accurate to within ``rounding_error_bound``.
    """
    left = np.column_stack([a, np.einsum("nf,nf->n", a, a), np.ones(len(a), a.dtype)])
    right = np.vstack([-2 * b.T, np.ones(len(b), b.dtype), np.einsum("nf,nf->n", b, b)])
    block_size = max(_MAX_BLOCK_BYTES // (len(b) * b.itemsize), 1)
    for start in range(0, len(a), block_size):
        block = slice(start, start + block_size)
        yield block, left[block] @ right


def rounding_error_bound(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return a bound on the floating-point error of ``squared_distances`` for each row of ``a``."""
    norm_sums = np.linalg.norm(a, axis=1) + np.linalg.norm(b, axis=1).max()
    return 2 * (a.shape[1] + 4) * np.finfo(a.dtype).eps * norm_sums**2


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid."""
    return np.concatenate(
        [d.argmin(axis=1) for _, d in squared_distances(vectors, centroids)]
    )


def choose_pivots(
    vectors: np.ndarray, max_pivots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Choose up to ``max_pivots`` pivots with a few k-means iterations, dropping empty clusters.

    Returns the pivots and the index of each vector's nearest pivot.
    """
    initial_idx = np.random.default_rng(0).permutation(len(vectors))[:max_pivots]
    pivots = np.unique(vectors[initial_idx], axis=0)
    for iteration in range(_PIVOT_REFINEMENTS + 1):
        used_idx, assignments = np.unique(
            nearest_centroid(vectors, pivots), return_inverse=True
        )
        if iteration < _PIVOT_REFINEMENTS:
            sums = np.column_stack(
                [np.bincount(assignments, column) for column in vectors.T]
            )
            pivots = sums / np.bincount(assignments)[:, None]
    return pivots[used_idx], assignments


def boundary_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return a lower bound on the distance from each vector to each pivot's Voronoi cell.

    The cell lies beyond the hyperplane that bisects its pivot and the vector's nearest pivot. The
    bound for the nearest pivot itself is -infinity.
    """
    tolerance = 4 * rounding_error_bound(vectors, pivots)[:, None]
    bounds = np.empty((len(vectors), len(pivots)))
    for block, sq_dists in squared_distances(vectors, pivots):
        nearest = sq_dists.argmin(axis=1)
        ((_, pivot_sq_dists),) = squared_distances(pivots[nearest], pivots)
        margin = sq_dists - sq_dists.min(axis=1, keepdims=True) - tolerance[block]
        bounds[block] = margin / (
            2 * np.sqrt(np.maximum(pivot_sq_dists, 0) + tolerance[block]) + 1e-300
        )
        np.put_along_axis(bounds[block], nearest[:, None], -np.inf, axis=1)
    return bounds
