import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.operators.distance_moments import DistanceMoments
from foldwise.plans.biopsies.explore import (
    approx_class_distances,
    find_close_vector_pairs,
)
from foldwise.session import create_local_df
from tests.compare import ScaledSamples, physical_plan


def test_bounds_hold_with_duplicates_outliers_and_empty_class(spark):
    vectors = np.random.default_rng(0).standard_cauchy((600, 4)) + 1e4
    vectors[::3], vectors[1] = vectors[0], 1e9
    rows = [(i, i % 2, vector) for i, vector in enumerate(vectors.tolist())]
    points = create_local_df(
        spark, rows, "id bigint, class_no int, features array<double>"
    )
    moments = DistanceMoments.fit(
        points.repartition(3), "id", F.col("class_no"), n_classes=3
    )
    sums_df = points.select("id", moments.sums(F.col("features")))
    assert "Exchange" not in physical_plan(sums_df)

    lower, estimate, upper = np.array(
        [sums for _, sums in sorted(sums_df.collect())]
    ).swapaxes(0, 1)
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    exact = distances @ (np.arange(600)[:, None] % 2 == np.arange(3))
    for values in (exact, estimate):
        assert np.all(lower <= values * (1 + 1e-6)) and np.all(
            values <= upper * (1 + 1e-6)
        )
    assert not upper[:, 2].any()


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_mean_distances_are_bounded_and_estimated_within_one_percent(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    samples, actual = (
        ScaledSamples(data_dir),
        approx_class_distances(spark, data_dir).toArrow(),
    )
    actual = actual.sort_by("sample_id")
    assert actual["sample_id"].to_pylist() == samples.ids.tolist()
    for name, mask in {
        "benign": ~samples.malignant,
        "malignant": samples.malignant,
    }.items():
        sums = [np.linalg.norm(samples.z[mask] - z, axis=1).sum() for z in samples.z]
        exact = np.array(sums) / (mask.sum() - mask)
        lower, mean, upper = (
            actual[f"{stat}_to_{name}"].to_numpy() for stat in ("least", "mean", "most")
        )
        assert np.all(lower - 1e-6 <= exact) and np.all(exact <= upper + 1e-6)
        assert mean == pytest.approx(exact, rel=0.01)


def test_close_pairs_collapse_duplicates_into_one_vector(spark):
    coordinate_expr = "CASE id WHEN 7 THEN 0.5 WHEN 8 THEN 9 ELSE 0 END"
    samples = spark.range(100_000).selectExpr(
        "id AS sample_id",
        "if(id < 10, 'M', 'B') AS diagnosis",
        f"array({coordinate_expr}, 1D) AS features",
    )
    assert sorted(find_close_vector_pairs(samples, 1.0).collect()) == [
        (0, 99_998, 8, 0, 99_998, 8, 0.0),
        (0, 99_998, 8, 7, 1, 1, 0.5),
    ]
