"""Centroid models: class means, k-means clustering and nearest-centroid classification."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.vectors import array_argmin, euclidean, vector_literal
from foldwise.models.scaling import explode_features
from foldwise.operators.kmeans import run_lloyd, choose_initial_centroids
from foldwise.session import collect_bounded, create_local_df
from foldwise.sources.datasets import BENIGN, MALIGNANT, is_malignant, predict_diagnosis
from foldwise.sources.outputs import publish_table


class Centroid(NamedTuple):
    """A centroid's ID, coordinates and optional diagnosis label."""

    centre_no: int
    vector: list[float]
    diagnosis: str | None = None


@dataclass(frozen=True)
class Centroids:
    """A small set of centroids, ordered by ``centre_no``."""

    centres: tuple[Centroid, ...]

    @classmethod
    def of_groups(cls, samples: DataFrame, group_id: Column) -> Centroids:
        """Compute the mean feature vector for each value of ``group_id``."""
        values = explode_features(samples.withColumn("_number", group_id), "_number")
        vectors: dict[int, list[float]] = {}
        means = values.groupBy("_number", "feature_no").avg("value")
        for group, _, mean in sorted(
            collect_bounded(means, "coordinates of centres", 1_000_000)
        ):
            vectors.setdefault(group, []).append(mean)
        return cls(tuple(Centroid(*item) for item in vectors.items()))

    @classmethod
    def of_classes(cls, samples: DataFrame) -> Centroids:
        """Compute a centroid for each class present: 1 for benign and 2 for malignant."""
        means = cls.of_groups(samples, is_malignant().cast("int") + 1)
        return means.labelled_as({1: BENIGN, 2: MALIGNANT})

    def by_rising_sum(self) -> Centroids:
        """Renumber centroids from 1 by ascending coordinate sum, to allow a fixed label mapping."""
        ordered = sorted(self.centres, key=lambda centroid: sum(centroid.vector))
        return Centroids(
            tuple(c._replace(centre_no=i) for i, c in enumerate(ordered, start=1))
        )

    def labelled_as(self, mapping: Mapping[int, str]) -> Centroids:
        """Label each centroid by looking up its ID in ``mapping``, defaulting to benign."""
        labeled = (
            c._replace(diagnosis=mapping.get(c.centre_no, BENIGN)) for c in self.centres
        )
        return Centroids(tuple(labeled))

    def labelled_by(self, samples: DataFrame) -> Centroids:
        """Label each centroid by majority vote of its assigned samples. Ties go to benign."""
        majority = predict_diagnosis(F.avg(is_malignant().cast("int")))
        votes = self.transform(samples).groupBy("centre_no").agg(majority)
        return self.labelled_as(dict(votes.collect()))

    def transform(self, samples: DataFrame) -> DataFrame:
        """Add the nearest centroid's ``centre_no``, ``distance`` and diagnosis as ``predicted``.

        Ties go to the lower ID. All three columns are null if there are no centroids or features.
        """
        nearest_index = array_argmin(F.col("_distances"))

        def select_nearest(values: list, element_type: str) -> Column:
            return F.element_at(
                F.lit(values).cast(f"array<{element_type}>"), nearest_index
            )

        nearest_cols = {
            "centre_no": select_nearest(
                [centroid.centre_no for centroid in self.centres], "int"
            ),
            "distance": F.array_min("_distances"),
            "predicted": select_nearest(
                [centroid.diagnosis for centroid in self.centres], "string"
            ),
        }
        with_distances = samples.withColumn("_distances", self.distances())
        return with_distances.withColumns(nearest_cols).drop("_distances")

    def distances(self) -> Column:
        """Return an array of the Euclidean distances from ``features`` to each centroid."""
        distance_cols = [
            euclidean(F.col("features"), vector_literal(c.vector)) for c in self.centres
        ]
        return F.array(*distance_cols).cast("array<double>")

    def save(self, path: str) -> None:
        """Write the centroids to a new path."""
        schema = "centre_no int, vector array<double>, diagnosis string"
        publish_table(
            create_local_df(SparkSession.active(), self.centres, schema), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Centroids:
        """Load centroids written by ``save``."""
        return cls(
            tuple(Centroid(*row) for row in sorted(spark.read.parquet(path).collect()))
        )


def fit_kmeans(
    samples: DataFrame,
    ks: Sequence[int],
    max_iterations: int = 100,
    n_init: int = 4,
    tolerance: float = 1e-4,
    seed: int = 3,
) -> dict[int, Centroids]:
    """Fit k-means for each ``k``, keeping the lowest-cost run of ``n_init`` initializations.

    The cost is the sum of squared distances. All runs share their scans, and each stops when its
    relative cost decrease is at most ``tolerance``. Fewer than ``k`` centroids are returned if
    there are fewer than ``k`` distinct samples.
    """
    candidates = choose_initial_centroids(samples, n_init * max(ks), seed)
    if not len(candidates):
        return dict.fromkeys(ks, Centroids(()))
    initial_centroids = [
        np.roll(candidates, -k * run, axis=0)[:k] for k in ks for run in range(n_init)
    ]
    fits = iter(run_lloyd(samples, initial_centroids, max_iterations, tolerance))
    best = {
        k: min(islice(fits, n_init), key=lambda fit: fit.cost).centres.tolist()
        for k in ks
    }
    return {
        k: Centroids(
            tuple(Centroid(*item) for item in enumerate(sorted(centroids), start=1))
        )
        for k, centroids in best.items()
    }
