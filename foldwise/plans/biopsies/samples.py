"""Labelled samples shared by all biopsy jobs, with train/test splits, folds and resamples."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.models.scaling import FeatureScaler
from foldwise.operators.profiling import class_share
from foldwise.operators.sampling import (
    assign_folds,
    bootstrap_weights,
    stratified_split,
)
from foldwise.session import materialize, repartition_if_small, tidy
from foldwise.sources.datasets import is_trainable
from foldwise.sources.outputs import Run, publish_tables_atomically
from foldwise.sources.tables import N_FEATURES, read_table

TEST_SHARE = 0.2
FOLDS = 10
RESAMPLES = 25


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read biopsies with diagnosis B or M and complete features.

    Duplicate samples with different ids are kept.
    """
    return read_table(spark, data_dir, "biopsies").where(is_trainable(N_FEATURES))


def read_scaled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the samples, standardize them to z-scores and materialize them for reuse."""
    samples = read_samples(spark, data_dir)
    return materialize(
        FeatureScaler.fit(samples).transform(repartition_if_small(samples, "sample_id"))
    )


def read_scaled_sets(spark: SparkSession, data_dir: str) -> SampleSets:
    """Return standardized train and test sets. The scaler is fitted on both sets combined."""
    samples = read_samples(spark, data_dir)
    return SampleSets.split(FeatureScaler.fit(samples).transform(samples))


@dataclass(frozen=True)
class SampleSets:
    """An 80/20 train/test split stratified by diagnosis, with test counts rounded up."""

    train: DataFrame
    test: DataFrame

    @classmethod
    def split(cls, samples: DataFrame) -> SampleSets:
        """Split the samples into stratified train and test sets."""
        flagged = stratified_split(
            samples, "diagnosis", TEST_SHARE, "test", ["sample_id"]
        )
        flagged = materialize(repartition_if_small(flagged, "sample_id"))
        is_test = F.col("drawn")
        return cls(
            flagged.where(~is_test).drop("drawn"), flagged.where(is_test).drop("drawn")
        )

    def labelled(self) -> DataFrame:
        """Union both sets, adding a ``split`` column with the set name."""
        train, test = (
            df.withColumn("split", F.lit(name)) for name, df in vars(self).items()
        )
        return train.unionByName(test)

    def balance(self) -> DataFrame:
        """Return the class balance as ``split, diagnosis, n_rows, class_share``."""
        return class_share(self.labelled(), "diagnosis", by=["split"])

    def save(self, folder: str) -> None:
        """Write both sets atomically to a new directory."""
        publish_tables_atomically(vars(self), folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SampleSets:
        """Read sets written by ``save``."""
        return cls(
            spark.read.parquet(f"{folder}/train"), spark.read.parquet(f"{folder}/test")
        )


@tidy
def biopsy_class_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the train and test ``sets``, and return each sample's split and class share."""
    run = Run.over_tables(spark, "biopsy_class_split", out_dir, data_dir, "biopsies")
    sets = run.saved(
        "sets", SampleSets, lambda: SampleSets.split(read_samples(spark, data_dir))
    )
    # Broadcast the class balance: it has at most four rows (two splits by two diagnoses).
    joined = sets.labelled().join(F.broadcast(sets.balance()), ["split", "diagnosis"])
    return joined.select("sample_id", "diagnosis", "split", "class_share")


@tidy
def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign samples evenly to ten cross-validation folds, stratified by diagnosis."""
    samples = read_samples(spark, data_dir).select("sample_id", "diagnosis")
    return assign_folds(samples, FOLDS, "sample_id", strata="diagnosis")


@tidy
def bootstrap_resamples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate row weights for 25 deterministic bootstrap resamples, and flag out-of-bag rows."""
    weighted = bootstrap_weights(read_samples(spark, data_dir), RESAMPLES, "sample_id")
    exploded = weighted.select(
        "sample_id", F.posexplode("weights").alias("position", "weight")
    )
    return exploded.select(
        (F.col("position") + 1).alias("resample"),
        "sample_id",
        "weight",
        (F.col("weight") == 0).alias("left_out"),
    )
