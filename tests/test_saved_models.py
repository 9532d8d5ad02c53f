"""Test jobs that apply, refresh or evaluate saved models against NumPy and Python references."""

import math

import numpy as np
import pytest
from foldwise.operators.evaluation import roc_table
from foldwise.plans.biopsies import classify
from foldwise.plans.biopsies.samples import read_scaled_sets
from foldwise.session import create_local_df
from tests.compare import ScaledSamples, assert_same_rows, fetch_rows, sampling_hash
from tests.test_studies import stop


def reference_scaled_sheets(data_dir):
    """Return each lab sheet's diagnosis and z-scores, standardized with the biopsy statistics.

    The z-scores are None if any feature is missing or non-finite.
    """
    features_by_id = dict(
        fetch_rows(data_dir, "SELECT sample_id, features FROM biopsies")
    )
    biopsy_features = np.array(
        [features_by_id[key] for key in ScaledSamples(data_dir).ids]
    )
    mean = biopsy_features.mean(axis=0)
    std = biopsy_features.std(axis=0, ddof=1)
    scaled_sheets = {}
    std = np.where(std > 0, std, np.inf)
    for key, _, diagnosis, *values in fetch_rows(data_dir, "FROM lab_sheets"):
        values = np.array(values, float)
        scaled_sheets[key] = diagnosis, (
            (values - mean) / std if np.isfinite(values).all() else None
        )
    return scaled_sheets


def test_explicit_cluster_mapping_overrides_majority_labels(spark, small_dir):
    scaled_sets = read_scaled_sets(spark, small_dir)
    predictions = classify.classify_by_kmeans(scaled_sets, {1: "M", 2: "B"}).collect()
    assert np.mean([row["predicted"] == row["diagnosis"] for row in predictions]) < 0.25


def test_roc_table_matches_hand_computed_values(spark):
    rows = [(0.1, False), (0.35, True), (0.35, False), (0.8, True), (0.9, False)]
    scored_df = create_local_df(spark, rows, "p double, ill boolean")
    metrics_by_cutoff = {
        row[0]: row[1:]
        for row in roc_table(scored_df, scored_df.p, scored_df.ill).collect()
    }
    assert metrics_by_cutoff[34] == (2, 0, 2, 1, 1, 1 / 3, 3.5 / 6)
    assert metrics_by_cutoff[35] == (1, 1, 1, 2, 0.5, 2 / 3, 3.5 / 6)


def test_roc_report_matches_saved_scores(spark, medium_dir, tmp_path):
    actual = classify.classifier_roc_report(spark, medium_dir, tmp_path).collect()
    expected = []
    for model in ("logistic", "knn", "forest"):
        rows = spark.read.parquet(str(tmp_path / "scores" / model)).collect()
        pos_scores, neg_scores = (
            np.array([r.p_malignant for r in rows if r.diagnosis == d]) for d in "MB"
        )
        auc = np.mean(np.sign(pos_scores[:, None] - neg_scores) + 1) / 2
        assert auc >= 0.92 and len(rows) == ScaledSamples(medium_dir).is_test.sum()
        for cutoff in range(101):
            tp = int(sum(pos_scores > cutoff / 100))
            tn = int(sum(neg_scores <= cutoff / 100))
            confusion_counts = tp, len(pos_scores) - tp, len(neg_scores) - tn, tn
            expected.append(
                (
                    model,
                    cutoff,
                    *confusion_counts,
                    tp / len(pos_scores),
                    tn / len(neg_scores),
                    auc,
                )
            )
    assert_same_rows(actual, expected)
