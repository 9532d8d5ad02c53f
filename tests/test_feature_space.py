"""Tests for feature scaling, PCA, hierarchical feature clustering and k-means."""

from itertools import combinations

import numpy as np
import pytest

from foldwise.models.centroids import Centroid, Centroids
from foldwise.models.feature_tree import FeatureDistances
from foldwise.models.pca import PrincipalComponents
from foldwise.models.scaling import FeatureScaler
from foldwise.plans.biopsies import classify, explore
from foldwise.session import create_local_df
from foldwise.sources.tables import SCHEMAS
from tests.compare import ScaledSamples, assert_same_rows

EXAMPLE_FEATURES = [[1, 2, 9], [2, 1, 7], [3, 3, 8], [7, 8, 9], [8, 7, 7], [9, 9, 8]]


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def reference_pca(z):
    _, singular_values, components = np.linalg.svd(z, full_matrices=False)
    signs = np.sign([row[np.abs(row).argmax()] for row in components])
    variances = singular_values**2 / (len(z) - 1)
    return np.where(variances < 1e-10, 0, variances), z @ (components.T * signs)


def test_results_match_hand_computed_values(spark, tmp_path):
    rows = [
        (i, "BM"[i > 3], features)
        for i, features in enumerate(EXAMPLE_FEATURES, start=1)
    ]
    samples = create_local_df(spark, rows, SCHEMAS["biopsies"])
    FeatureScaler.fit(samples).save(tmp_path / "scaling")
    scaler = FeatureScaler.load(spark, str(tmp_path / "scaling"))
    assert scaler.means + scaler.sds == pytest.approx(
        (5, 5, 8, 3.405877, 3.405877, 0.894427)
    )
    scaled = scaler.transform(samples)
    for skip, expected in ((False, [1.785421, 3.060004]), (True, [1.785421, 3.344324])):
        actual = sorted(
            explore.anchor_distances(scaled, skip_first_per_class=skip).collect()
        )
        assert [row["mean_distance"] for row in actual] == pytest.approx(expected)
    distances = FeatureDistances.fit(scaled, 3)
    assert_same_rows(
        distances.merges(), [(1, 2, 0.587220, 2), (1, 3, 3.363490, 3)], 1e-6
    )
    assert_same_rows(
        distances.clusters(spark, 2).collect(), [(1, 2, [1, 2]), (2, 1, [3])]
    )
    variance_ratios = PrincipalComponents.fit(scaled, 3).variances / 3
    assert variance_ratios == pytest.approx([0.655172, 0.344828, 0], abs=1e-6)


def test_merge_ties_are_broken_by_lowest_feature_number():
    merges = FeatureDistances(1 - np.eye(4)).merges()
    assert [merge[:2] for merge in merges] == [(1, 2), (1, 3), (1, 4)]


def test_feature_dendrogram_matches_reference_complete_linkage(spark, data_dir):
    z = ScaledSamples(data_dir).z
    distances = np.linalg.norm(z[:, :, None] - z[:, None, :], axis=0)
    clusters, merges = {i: [i] for i in range(30)}, []
    while len(clusters) > 1:
        pairs = combinations(sorted(clusters), 2)
        linkages = (
            (distances[np.ix_(clusters[a], clusters[b])].max().round(10), a, b)
            for a, b in pairs
        )
        height, a, b = min(linkages)
        clusters[a] = clusters[a] + clusters.pop(b)
        merges.append((len(merges) + 1, a + 1, b + 1, height, len(clusters[a])))
        if len(clusters) == 5:
            groups = [sorted(i + 1 for i in members) for members in clusters.values()]
    assert_same_rows(explore.feature_dendrogram(spark, data_dir).collect(), merges)
    expected = [
        (cluster_no, len(members), members)
        for cluster_no, members in enumerate(groups, start=1)
    ]
    assert_same_rows(explore.feature_clusters(spark, data_dir).collect(), expected)


def test_pca_matches_numpy_svd(spark, data_dir):
    samples = ScaledSamples(data_dir)
    variances, scores = reference_pca(samples.z)
    variance_ratios = variances / variances.sum()
    expected = zip(
        range(1, 31), np.sqrt(variances), variance_ratios, np.cumsum(variance_ratios)
    )
    assert_same_rows(explore.pca_variance(spark, data_dir).collect(), expected)
    expected = [
        (sample_id, "BM"[malignant], k + 1, row[k])
        for sample_id, malignant, row in zip(
            samples.ids.tolist(), samples.malignant.tolist(), scores
        )
        for k in range(10)
    ]
    assert_same_rows(explore.pca_scores(spark, data_dir).collect(), expected)


def test_projecting_features_onto_loadings_reproduces_scores(spark, data_dir):
    z = ScaledSamples(data_dir).z
    actual = sorted(explore.pca_loadings(spark, data_dir).collect())
    loadings = np.reshape([row["loading"] for row in actual], (10, 30))
    assert z @ loadings.T == pytest.approx(reference_pca(z)[1][:, :10], abs=1e-9)


def test_pca_boxplots_match_numpy(spark, data_dir):
    samples = ScaledSamples(data_dir)
    expected = []
    for malignant in (False, True):
        for k, values in enumerate(
            reference_pca(samples.z)[1][samples.malignant == malignant].T[:10]
        ):
            q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
            inliers = values[
                (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
            ]
            whiskers = inliers.min(), inliers.max(), len(values) - len(inliers)
            expected.append(
                (k + 1, "BM"[malignant], len(values), q1, median, q3, *whiskers)
            )
    assert_same_rows(explore.pca_class_boxplots(spark, data_dir).collect(), expected)


def test_equidistant_point_is_assigned_to_first_centroid(spark):
    centroids = Centroids((Centroid(1, [0.0], "B"), Centroid(2, [2.0], "M")))
    points = create_local_df(
        spark, [([1.0],), ([1.5],), (None,)], "features array<double>"
    )
    actual = [row[1:] for row in centroids.transform(points).collect()]
    assert actual == [(1, 1.0, "B"), (2, 0.5, "M"), (None, None, None)]


def test_kmeans_converges_to_compact_clusters(spark, data_dir, tmp_path):
    samples = ScaledSamples(data_dir)
    actual = sorted(classify.kmeans_clusters(spark, data_dir, tmp_path).collect())
    ids, cluster, distance = map(np.array, zip(*actual))
    assert ids.tolist() == samples.ids.tolist() and cluster[0] == 1
    means = np.array(
        [samples.z[cluster == cluster_no].mean(axis=0) for cluster_no in (1, 2)]
    )
    centroid_distances = np.linalg.norm(samples.z[:, None] - means, axis=2)
    assert distance == pytest.approx(
        centroid_distances[np.arange(len(ids)), cluster - 1]
    )
    assert np.mean(centroid_distances.argmin(axis=1) + 1 == cluster) >= 0.995
    by_diagnosis = [samples.z[samples.malignant == label] for label in (False, True)]
    cost_by_diagnosis = sum(
        len(group) * group.var(axis=0).sum() for group in by_diagnosis
    )
    assert np.square(distance).sum() <= cost_by_diagnosis
    saved_centroids = Centroids.load(spark, str(tmp_path / "centres")).centres
    assert np.array([centroid.vector for centroid in saved_centroids]) == pytest.approx(
        means
    )


def test_kmeans_classifies_held_out_samples(spark, medium_dir):
    predictions = classify.kmeans_classifier(spark, medium_dir).collect()
    assert len(predictions) == ScaledSamples(medium_dir).is_test.sum()
    assert len({(row["cluster_no"], row["predicted"]) for row in predictions}) == 2
    assert np.mean([row["diagnosis"] == row["predicted"] for row in predictions]) >= 0.8


def test_multiple_centroids_outperform_single_cluster_baseline(spark, medium_dir):
    samples = ScaledSamples(medium_dir)
    baseline, *others = sorted(
        classify.kmeans_accuracy_sweep(spark, medium_dir).collect()
    )
    n_train = (~samples.is_test).sum()
    benign_fraction = 1 - samples.malignant[samples.is_test].mean()
    assert tuple(baseline) == pytest.approx(
        (1, samples.is_test.sum(), benign_fraction, 30 * (n_train - 1))
    )
    assert [row["k"] for row in others] == [2, 3, 4, 5]
    assert all(
        row["within_ss"] < baseline["within_ss"] and row["accuracy"] >= 0.78
        for row in others
    )
