"""Pairwise distances and hierarchical clustering of features."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.models.pca import validate_feature_count
from foldwise.operators.batches import to_matrix, sum_over_batches
from foldwise.operators.profiling import group_members
from foldwise.session import create_local_df

# Distances within this relative tolerance are tied, to absorb rounding from summation order.
_TIE_TOLERANCE = 1e-12


class ClusterMerge(NamedTuple):
    """A merge of two clusters, each identified by its lowest feature number."""

    cluster_a: int
    cluster_b: int
    height: float
    n_features: int


@dataclass(frozen=True)
class FeatureDistances:
    """Pairwise Euclidean distances between feature columns, computed over all samples."""

    matrix: np.ndarray

    @classmethod
    def fit(cls, samples: DataFrame, n_features: int) -> FeatureDistances:
        """Sum squared differences in one scan. Identical columns have a distance of exactly 0."""
        validate_feature_count(n_features)

        def sum_squared_diffs(batch: pa.RecordBatch) -> np.ndarray:
            columns = np.ascontiguousarray(to_matrix(batch["features"]).T)
            sums = np.zeros((n_features, n_features))
            for a in range(1, n_features):
                diffs = columns[:a] - columns[a]
                sums[a, :a] = np.einsum("fn,fn->f", diffs, diffs)
            return sums

        lower = sum_over_batches(
            samples.select("features"), sum_squared_diffs, (n_features,) * 2
        )
        return cls(np.sqrt(lower + lower.T))

    def heatmap(self, spark: SparkSession) -> DataFrame:
        """Return ``feature_a, feature_b, distance`` and ``row_z``, a z-score per ``feature_a``."""
        rows = (
            (a + 1, b + 1, distance) for (a, b), distance in np.ndenumerate(self.matrix)
        )
        cells = create_local_df(
            spark, rows, "feature_a int, feature_b int, distance double"
        )
        window = Window.partitionBy("feature_a")
        centered = F.col("distance") - F.avg("distance").over(window)
        return cells.withColumn(
            "row_z", F.try_divide(centered, F.stddev_samp("distance").over(window))
        )

    def merges(self) -> list[ClusterMerge]:
        """Return the merge sequence of complete-linkage agglomerative clustering.

        The distance between two clusters is that of their farthest members. The closest pair merges
        first, and ties go to the smallest pair of cluster IDs.
        """
        distances = self.matrix.copy()
        np.fill_diagonal(distances, np.inf)
        sizes, merges = [1] * len(distances), []
        for _ in range(len(distances) - 1):
            a, b = np.argwhere(distances <= distances.min() * (1 + _TIE_TOLERANCE))[
                0
            ].tolist()
            sizes[a] += sizes[b]
            merges.append(ClusterMerge(a + 1, b + 1, float(distances.min()), sizes[a]))
            distances[a] = distances[:, a] = np.maximum(distances[a], distances[b])
            distances[b] = distances[:, b] = np.inf
        return merges

    def dendrogram(self, spark: SparkSession) -> DataFrame:
        """Return one row per merge, numbered by ``step``."""
        rows = [(step, *merge) for step, merge in enumerate(self.merges(), start=1)]
        schema = "step int, cluster_a int, cluster_b int, height double, n_features int"
        return create_local_df(spark, rows, schema)

    def clusters(self, spark: SparkSession, k: int) -> DataFrame:
        """Cut the dendrogram into ``k`` clusters, numbered in order of their lowest feature."""
        labels = np.arange(1, len(self.matrix) + 1)
        for merge in self.merges()[: max(len(labels) - k, 0)]:
            labels[labels == merge.cluster_b] = merge.cluster_a
        cluster_nos = np.unique(labels, return_inverse=True)[1] + 1
        features = create_local_df(
            spark, enumerate(cluster_nos, start=1), "feature_no int, cluster_no int"
        )
        return group_members(features, "cluster_no", "feature_no").select(
            "cluster_no", F.size("members").alias("n_features"), "members"
        )
