"""Principal component analysis (PCA) of mean-centered features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.vectors import dot
from foldwise.operators.batches import to_matrix, as_vectors, sum_over_batches
from foldwise.session import create_local_df
from foldwise.sources.outputs import publish_table

# A features-by-features matrix is collected to the driver; at this limit it takes 128 MB.
MAX_FEATURES = 4000
_VARIANCE_EPSILON = 1e-10


def validate_feature_count(n_features: int) -> None:
    """Raise ``ValueError`` if there are too many features to collect a pairwise matrix."""
    if n_features > MAX_FEATURES:
        raise ValueError(
            f"at most {MAX_FEATURES} features are supported, not {n_features}"
        )


@dataclass(frozen=True)
class PrincipalComponents:
    """Eigenvalues of the covariance matrix in descending order, with unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude loading is positive.
    """

    variances: np.ndarray
    loadings: np.ndarray

    @classmethod
    def fit(cls, samples: DataFrame, n_features: int) -> PrincipalComponents:
        """Fit from the Gram matrix, computed in one scan. Features must have zero mean."""
        validate_feature_count(n_features)

        def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
            rows = np.column_stack([to_matrix(batch["features"]), np.ones(len(batch))])
            return rows.T @ rows

        gram = sum_over_batches(
            samples.select("features"), compute_gram_matrix, (n_features + 1,) * 2
        )
        variances, vectors = np.linalg.eigh(gram[:-1, :-1] / max(gram[-1, -1] - 1, 1))
        variances = variances[::-1]
        vectors = vectors[:, ::-1]
        largest = vectors[np.abs(vectors).argmax(axis=0), np.arange(n_features)]
        return cls(
            np.where(variances < _VARIANCE_EPSILON, 0.0, variances),
            vectors * np.sign(largest),
        )

    def variance_table(self, spark: SparkSession) -> DataFrame:
        """Return ``component, sd, variance_share, cumulative_share``.

        The result is empty if the total variance is zero.
        """
        cumulative = np.cumsum(self.variances)
        total = cumulative[-1]
        rows = [
            (i + 1, variance**0.5, variance / total, cumulative[i] / total)
            for i, variance in enumerate(self.variances if total else [])
        ]
        schema = (
            "component int, sd double, variance_share double, cumulative_share double"
        )
        return create_local_df(spark, rows, schema)

    def loading_table(self, spark: SparkSession, k: int) -> DataFrame:
        """Return ``component, feature_no, loading`` for the first ``k`` components."""
        rows = (
            (c + 1, f + 1, value)
            for (f, c), value in np.ndenumerate(self.loadings[:, :k])
        )
        return create_local_df(
            spark, rows, "component int, feature_no int, loading double"
        )

    def transform(self, samples: DataFrame, k: int) -> DataFrame:
        """Replace ``features`` with their projection onto the first ``k`` components."""
        loadings = self.loadings[:, :k]

        @F.arrow_udf("array<double>")
        def project(features: pa.Array) -> pa.Array:
            return as_vectors(to_matrix(features) @ loadings)

        return samples.withColumn("features", project("features"))

    def with_residual(self, samples: DataFrame, k: int) -> DataFrame:
        """Project as in ``transform`` and add ``residual``, the reconstruction error's L2 norm."""
        scores, n = F.col("features"), len(self.variances)
        dropped = F.slice(scores, k + 1, n)
        output_cols = {
            "features": F.slice(scores, 1, k),
            "residual": F.sqrt(dot(dropped, dropped)),
        }
        return self.transform(samples, n).withColumns(output_cols)

    def save(self, path: str) -> None:
        """Write the components to a new path."""
        rows = zip(
            range(1, len(self.variances) + 1), self.variances, self.loadings.T.tolist()
        )
        schema = "component int, variance double, loadings array<double>"
        publish_table(create_local_df(SparkSession.active(), rows, schema), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PrincipalComponents:
        """Load components written by ``save``."""
        _, variances, loadings = zip(*sorted(spark.read.parquet(str(path)).collect()))
        return cls(np.array(variances), np.array(loadings).T)
