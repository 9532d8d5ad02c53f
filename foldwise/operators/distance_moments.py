"""Linear-time estimates of each point's total distance to every class, with guaranteed bounds.

A squared distance is the dot product of two augmented vectors. One small moment matrix per cell of
points therefore gives the exact sums of the second and fourth powers of the distances from any
point to that cell. These bound the sum of the distances: from above by Jensen's inequality, and
from below by Hölder's. The estimate between the bounds is exact if the distances are log-normal.

A cell holds the points of one class in one ring around their nearest pivot. The rings double in
width, which keeps outliers from loosening the bounds for the remaining points. A heavily duplicated
vector becomes a pivot and is alone in its innermost ring, so its contribution to each sum is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.operators.batches import to_matrix, as_vectors, runs, sum_over_batches
from foldwise.operators.geometry import choose_pivots, nearest_centroid

NUM_PIVOTS = 16

_NUM_RINGS = 7
_SAMPLES_PER_PIVOT = 64
_ESTIMATE_COLUMNS = ("least", "estimate", "most")


@dataclass(frozen=True)
class DistanceMoments:
    """The ``pivots``, and the ``moments`` of all points aggregated by pivot, ring and class.

    Their size does not depend on the number of points.
    """

    pivots: np.ndarray
    moments: np.ndarray

    @classmethod
    def fit(
        cls,
        points_df: DataFrame,
        key_col: str,
        class_no: Column,
        n_classes: int,
        n_pivots: int = NUM_PIVOTS,
    ) -> DistanceMoments:
        """Aggregate the moments of ``features`` by zero-based ``class_no`` without shuffling rows.

        A sample, selected by the hash of the unique ``key_col``, is used only to choose the pivots
        and the ring radii.
        """
        sample_df = points_df.orderBy(F.xxhash64(key_col), key_col).limit(
            n_pivots * _SAMPLES_PER_PIVOT
        )
        sample = np.array(
            [row["features"] for row in sample_df.select("features").collect()]
        )
        if not len(sample):
            return cls(np.zeros((0, 0)), np.zeros((0, _NUM_RINGS, n_classes, 2, 2)))
        pivots, squared_radii = _choose_pivots_and_radii(sample, n_pivots)
        shape = (len(pivots), _NUM_RINGS, n_classes, *[pivots.shape[1] + 2] * 2)

        def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
            vectors = to_matrix(batch["features"])
            sums = np.zeros(shape)
            pivot_idx = nearest_centroid(vectors, pivots)
            augmented = _augment_offsets(vectors - pivots[pivot_idx])
            cell_coords = (
                pivot_idx,
                np.searchsorted(squared_radii, augmented[:, 1]),
                batch["class_no"].to_numpy(),
            )
            for cell, row_idx in runs(np.ravel_multi_index(cell_coords, shape[:3])):
                sums[np.unravel_index(cell, shape[:3])] = (
                    augmented[row_idx].T @ augmented[row_idx]
                )
            return sums

        labeled_df = points_df.select("features", class_no.alias("class_no"))
        return cls(pivots, sum_over_batches(labeled_df, compute_moments, shape))

    def sums(self, features: Column) -> Column:
        """Estimate the total distance to each class, as a struct of ``least, estimate, most`` arrays.

        The bounds hold for any input, up to rounding error. A class without points has a sum of 0.
        """

        @F.arrow_udf(", ".join(f"{name} array<double>" for name in _ESTIMATE_COLUMNS))
        def estimate_distance_sums(vectors: pa.Array) -> pa.Array:
            fields = map(as_vectors, self._enclose(to_matrix(vectors)))
            return pa.StructArray.from_arrays(list(fields), _ESTIMATE_COLUMNS)

        return estimate_distance_sums(features)

    def _enclose(self, vectors: np.ndarray) -> np.ndarray:
        totals = np.zeros((len(_ESTIMATE_COLUMNS), len(vectors), self.moments.shape[2]))
        for pivot, cells in zip(self.pivots, self.moments):
            augmented = _augment_offsets(vectors - pivot)
            dual = np.column_stack([augmented[:, 1::-1], -2 * augmented[:, 2:]])
            for ring, class_no in np.argwhere(cells[..., 0, 0]):
                products = dual @ cells[ring, class_no]
                n_points = cells[ring, class_no, 0, 0]
                sum_d2 = np.maximum(products[:, 0], 0)
                sum_d4 = np.maximum(
                    np.einsum("nf,nf->n", products, dual), sum_d2**2 / n_points
                )
                upper = np.sqrt(n_points * sum_d2)
                lower = sum_d2 * np.sqrt(sum_d2 / np.where(sum_d4 > 0, sum_d4, 1))
                totals[..., class_no] += lower, upper**0.75 * lower**0.25, upper
        return totals


def _choose_pivots_and_radii(
    sample: np.ndarray, n_pivots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most ``n_pivots`` pivots and the squared outer radii of their rings."""
    distinct, counts = np.unique(sample, axis=0, return_counts=True)
    heavy_hitters = distinct[(counts - 1) * n_pivots >= len(sample)]
    pivots, nearest = choose_pivots(distinct, n_pivots - len(heavy_hitters))
    base_radius = (
        np.median(np.linalg.norm(distinct - pivots[nearest], axis=1)) or sample.std()
    )
    radii = np.append(0, base_radius * 2.0 ** np.arange(_NUM_RINGS - 2))
    return np.vstack([heavy_hitters, pivots]), np.square(radii)


def _augment_offsets(offsets: np.ndarray) -> np.ndarray:
    """Prepend a 1 and the squared norm to each offset vector."""
    squared_norms = np.einsum("nf,nf->n", offsets, offsets)
    return np.column_stack([np.ones(len(offsets)), squared_norms, offsets])
