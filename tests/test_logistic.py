import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from foldwise.operators.evaluation import accuracy_report
from foldwise.plans.biopsies import classify
from foldwise.plans.biopsies.samples import read_scaled_sets
from foldwise.sources.datasets import is_malignant
from tests.compare import ScaledSamples, assert_same_rows, fetch_rows


def predict_probability(z, coefficients):
    return 1 / (1 + np.exp(-coefficients[0] - z @ coefficients[1:]))


def assert_optimal(z, malignant, coefficients, alpha, lam):
    """Assert that the coefficients satisfy the KKT conditions for the elastic net logistic loss."""
    residual = predict_probability(z, coefficients) - malignant
    w = coefficients[1:]
    gradient = z.T @ residual / len(z) + lam * (1 - alpha) * w
    violation_at_zero = np.maximum(np.abs(gradient) - lam * alpha, 0)
    violation = np.where(w == 0, violation_at_zero, gradient + lam * alpha * np.sign(w))
    assert abs(residual.mean()) < 1e-5 and np.abs(violation).max() < 1e-5


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "odd_dir"])
def test_every_model_on_regularization_path_is_optimal(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    samples = ScaledSamples(data_dir)
    path = np.array(sorted(classify.penalized_logistic_path(spark, data_dir).collect()))
    for model in path.reshape(20, 31, 4):
        assert_optimal(samples.z, samples.malignant, model[:, 3], *model[0, :2])
    assert np.count_nonzero(path[-30:, 3]) < 15


def test_unpenalized_probabilities_match_mllib(spark, medium_dir):
    splits = read_scaled_sets(spark, medium_dir)
    columns = {
        "features": array_to_vector("features"),
        "label": is_malignant().cast("double"),
    }
    train = splits.train.withColumns(columns).coalesce(1)
    model = LogisticRegression(maxIter=500, tol=1e-12).fit(train)
    p = vector_to_array("probability")[1]
    expected = model.transform(splits.test.withColumns(columns)).select(
        "sample_id", "diagnosis", p
    )
    actual = classify.logistic_predictions(spark, medium_dir).collect()
    assert_same_rows([row[:3] for row in actual], expected.collect(), tolerance=1e-4)
    assert all(row["predicted"] == "BM"[row["p_malignant"] > 0.5] for row in actual)
    assert np.mean([row["predicted"] == row["diagnosis"] for row in actual]) >= 0.88


def test_tuning_selects_most_accurate_penalty_per_alpha(spark, medium_dir):
    results = classify.penalized_logistic_tuning(spark, medium_dir).collect()
    assert len(results) == 20 and min(row["accuracy"] for row in results) >= 0.85
    for alpha in (0, 1):
        alpha_results = [row for row in results if row["alpha"] == alpha]
        alpha_results.sort(key=lambda row: -row["accuracy"])
        assert [row["is_best"] for row in alpha_results] == [True] + [False] * 9
        assert alpha_results[0]["accuracy"] >= 0.9


def test_bootstrap_estimate_is_close_to_held_out_accuracy(spark, medium_dir):
    (estimate,) = classify.logistic_bootstrap_accuracy(spark, medium_dir).collect()
    (held_out,) = accuracy_report(
        classify.logistic_predictions(spark, medium_dir)
    ).collect()
    assert estimate["accuracy"] == pytest.approx(held_out["accuracy"], abs=0.03)
    assert (
        0.8 < estimate["kappa"] < estimate["accuracy"] and estimate["accuracy_sd"] > 0
    )
