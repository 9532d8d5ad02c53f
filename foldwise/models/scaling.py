"""Standardization (centering and scaling) of feature vectors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.vectors import vector_literal
from foldwise.session import create_local_df
from foldwise.sources.outputs import publish_table


def explode_features(samples: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``features`` to long format: ``keep_cols``, 1-based ``feature_no`` and ``value``."""
    exploded = samples.select(
        *keep_cols, F.posexplode("features").alias("feature_no", "value")
    )
    return exploded.withColumn("feature_no", F.col("feature_no") + 1)


@dataclass(frozen=True)
class FeatureScaler:
    """Each feature's mean and sample standard deviation, which is 0 for constant features."""

    means: tuple[float, ...]
    sds: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> FeatureScaler:
        """Compute the statistics in one aggregation. Expects samples with no missing values."""
        by_feature = explode_features(samples).groupBy("feature_no")
        return cls._of(by_feature.agg(F.avg("value"), F.stddev_samp("value")))

    def transform(
        self, samples: DataFrame, if_constant: float | None = 0.0
    ) -> DataFrame:
        """Replace ``features`` with z-scores, using ``if_constant`` for zero-variance features."""
        means = vector_literal(self.means)
        sds = vector_literal(self.sds)
        z_scores = F.transform(
            "features",
            lambda x, i: F.coalesce(
                F.try_divide(x - F.get(means, i), F.get(sds, i)), F.lit(if_constant)
            ),
        )
        return samples.withColumn("features", z_scores)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as ``feature_no, mean, sd``."""
        rows = zip(range(1, len(self.means) + 1), self.means, self.sds)
        return create_local_df(spark, rows, "feature_no int, mean double, sd double")

    def save(self, path: str) -> None:
        """Write the statistics to a new path."""
        publish_table(self.table(SparkSession.active()), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureScaler:
        """Load a scaler written by ``save``."""
        return cls._of(spark.read.parquet(path))

    @classmethod
    def _of(cls, stats: DataFrame) -> FeatureScaler:
        rows = sorted(stats.collect())
        return cls(
            tuple(mean for _, mean, _ in rows), tuple(sd or 0.0 for _, _, sd in rows)
        )
