"""Nested holdout, train and test splits of the ratings.

A stratified 10% sample is the final holdout and the rest is the development set. A stratified 20%
of development is the test set and the rest is the training set. A model cannot score cold-start
rows (unseen user or movie), so they are moved back to development in the holdout split, and dropped
in the train/test split.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators.sampling import (
    HoldoutSplit,
    quantile_split_columns,
    split_by_quantile,
)
from foldwise.session import repartition_if_small, materialize_as_parquet, tidy
from foldwise.sources.datasets import usable_ratings
from foldwise.sources.outputs import Run, publish_tables_atomically
from foldwise.sources.tables import read_table

HOLDOUT_SHARE = 0.1
TEST_SHARE = 0.2

_PARTIES = ("user_id", "movie_id")


def read_usable_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ratings that are valid for training, without the timestamp column."""
    return usable_ratings(read_table(spark, data_dir, "ratings")).drop("ts")


def sample_holdout(
    ratings: DataFrame, keys: Sequence[str] = ("row_id",)
) -> HoldoutSplit:
    """Compute and materialize only the holdout split. Rows include a ``stratum`` column."""
    flagged = split_by_quantile(
        repartition_if_small(ratings, keys[-1]),
        "rating",
        HOLDOUT_SHARE,
        "holdout",
        keys,
    )
    return HoldoutSplit.of(
        materialize_as_parquet(flagged, ["drawn"]), _PARTIES, keys[-1]
    )


@dataclass(frozen=True)
class RatingSets:
    """Four disjoint sets that together contain every usable rating."""

    holdout: DataFrame
    train: DataFrame
    test: DataFrame
    dropped: DataFrame

    @classmethod
    def split(cls, ratings: DataFrame) -> RatingSets:
        """Compute both splits in two scans each, then materialize the ratings once."""
        ratings = repartition_if_small(ratings, "row_id")
        is_holdout = quantile_split_columns(
            ratings, "rating", HOLDOUT_SHARE, "holdout", ["row_id"]
        )["drawn"]
        holdout_split = HoldoutSplit.of(
            ratings.withColumn("drawn", is_holdout), _PARTIES, "row_id"
        )
        development = ratings.where(~is_holdout).unionByName(holdout_split.cold)
        is_test = quantile_split_columns(
            development, "rating", TEST_SHARE, "test", ["row_id"]
        )["drawn"]
        test_split = HoldoutSplit.of(
            development.withColumn("drawn", is_test), _PARTIES, "row_id"
        )

        dev_label = F.when(is_test, "test").otherwise("train")
        labelled = ratings.withColumn(
            "split", F.when(is_holdout, "holdout").otherwise(dev_label)
        )
        materialized = materialize_as_parquet(labelled, ["split"])
        cold_rows = holdout_split.cold.withColumn("split", dev_label)
        holdout, train, test = (
            materialized.unionByName(cold_rows)
            .where(F.col("split") == name)
            .drop("split")
            for name in ("holdout", "train", "test")
        )
        return cls(
            holdout_split.without_cold(holdout),
            train,
            test_split.without_cold(test),
            test_split.cold,
        )

    @property
    def development(self) -> DataFrame:
        """All non-holdout rows: the union of train, test and dropped."""
        return self.train.unionByName(self.test).unionByName(self.dropped)

    def labelled(self) -> DataFrame:
        """Union all four sets, adding a ``split`` column with the set name."""
        dfs = (df.withColumn("split", F.lit(name)) for name, df in vars(self).items())
        return reduce(DataFrame.unionByName, dfs)

    def save(self, folder: str) -> None:
        """Write the four sets atomically to a new directory."""
        publish_tables_atomically(vars(self), folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RatingSets:
        """Read sets written by ``save``."""
        return cls(
            *(spark.read.parquet(f"{folder}/{field.name}") for field in fields(cls))
        )


@tidy
def ratings_holdout_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ``development`` and ``holdout`` sets, and return each usable rating's split.

    ``returned`` flags cold-start rows (unseen user or movie) that were sampled for the holdout but
    moved back to development.
    """
    run = Run.over_tables(spark, "ratings_holdout_split", out_dir, data_dir, "ratings")

    @cache
    def get_sets() -> tuple[DataFrame, DataFrame]:
        holdout_split = sample_holdout(
            usable_ratings(read_table(spark, data_dir, "ratings"))
        )
        rows = holdout_split.rows.withColumn("returned", F.lit(False))
        cold_rows = holdout_split.cold.withColumn("returned", F.lit(True))
        return HoldoutSplit(rows, cold_rows, holdout_split.row_key).return_cold_rows()

    development, holdout = (
        run.table(name, lambda index=index: get_sets()[index]).withColumn(
            "split", F.lit(name)
        )
        for index, name in enumerate(("development", "holdout"))
    )
    return development.unionByName(holdout).select(
        "row_id", "stratum", "returned", "split"
    )


@tidy
def ratings_train_test_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the holdout, train, test and dropped ``sets``, and return each rating's split."""
    run = Run.over_tables(
        spark, "ratings_train_test_split", out_dir, data_dir, "ratings"
    )
    ratings = usable_ratings(read_table(spark, data_dir, "ratings"))
    sets = run.saved("sets", RatingSets, lambda: RatingSets.split(ratings))
    return sets.labelled().select("row_id", "split")
