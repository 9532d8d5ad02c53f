"""Resumable end-to-end pipelines, from raw biopsies to a classifier comparison."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.vectors import is_valid_vector
from foldwise.models.feature_tree import FeatureDistances
from foldwise.models.knn import knn_classify, tune_knn
from foldwise.models.logistic import (
    LASSO,
    PENALTY_GRID,
    RIDGE,
    Penalty,
    mark_best_penalties,
    tune_logistic,
)
from foldwise.models.pca import PrincipalComponents
from foldwise.models.scaling import FeatureScaler
from foldwise.models.trees.decision_tree import DecisionTree
from foldwise.models.trees.forest import Forest, feature_importance
from foldwise.operators.evaluation import accuracy_report, get_best_row
from foldwise.plans.biopsies import classify, explore
from foldwise.plans.biopsies.classify import ForestTuningConfig
from foldwise.plans.biopsies.samples import RESAMPLES, SampleSets
from foldwise.session import compute_once, run_concurrently, create_local_df, tidy
from foldwise.sources.datasets import is_trainable
from foldwise.sources.outputs import Run
from foldwise.sources.tables import N_FEATURES, read_table


@tidy
def classifier_leaderboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    search: ForestTuningConfig = ForestTuningConfig(),
) -> DataFrame:
    """Tune six classifiers on the training set, and compare their resampled and test accuracy.

    Writes the validated ``data``, each model's tuning and predictions, and the ``leaderboard``.
    """
    job_name = "classifier_leaderboard"
    run = Run.over_tables(
        spark, job_name, out_dir, data_dir, "biopsies", settings=search
    )
    sets = _prepare_samples(
        run.section("data"), read_table(spark, data_dir, "biopsies")
    )
    return run.table("leaderboard", lambda: _compare_models(run, sets, search))


@tidy
def biopsy_study_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    search: ForestTuningConfig = ForestTuningConfig(),
) -> DataFrame:
    """Run the full biopsy study, write all reports, and return the classifier leaderboard.

    The biopsies are validated, scaled and split. Features are profiled, clustered and reduced to
    principal components. Six classifiers are tuned and compared. The k-means sweep, the tuned
    forest's feature importance and a single decision tree are then written to aid interpretation.
    """
    run = Run.over_tables(
        spark, "biopsy_study", out_dir, data_dir, "biopsies", settings=search
    )
    biopsies = read_table(spark, data_dir, "biopsies")
    sets = _prepare_samples(run.section("data"), biopsies)
    _run_exploration(
        run.section("exploration"), biopsies, sets.train.unionByName(sets.test)
    )
    leaderboard = run.table("leaderboard", lambda: _compare_models(run, sets, search))

    run.table("kmeans/sweep", lambda: classify.sweep_kmeans(sets))
    forest = Forest.load(spark, run.path("forest/model"))
    run.table("forest/importance", lambda: feature_importance(forest, sets.test))
    tree = run.saved(
        "tree/nodes", DecisionTree, lambda: DecisionTree.fit(sets.train, N_FEATURES)
    )
    run.table("tree/score", lambda: accuracy_report(tree.transform(sets.test)))
    return leaderboard


def _prepare_samples(run: Run, biopsies: DataFrame) -> SampleSets:
    """Quarantine invalid biopsies with a rejection reason, then scale and split the valid ones."""
    is_valid = is_trainable(N_FEATURES)
    has_valid_features = is_valid_vector(F.col("features"), N_FEATURES)
    reason = F.when(has_valid_features, "bad_diagnosis").otherwise("bad_features")
    rejected = run.table(
        "rejected", lambda: biopsies.where(~is_valid).withColumn("reason", reason)
    )
    run.table("rejected_counts", rejected.groupBy("reason").count)
    samples = biopsies.where(is_valid)
    scaler = run.saved("scaling", FeatureScaler, lambda: FeatureScaler.fit(samples))
    sets = run.saved(
        "sets", SampleSets, lambda: SampleSets.split(scaler.transform(samples))
    )
    run.table("class_balance", sets.balance)
    return sets


def _run_exploration(run: Run, biopsies: DataFrame, scaled: DataFrame) -> None:
    spark = run.spark
    samples = biopsies.where(is_trainable(N_FEATURES))
    run.table("first_look", lambda: explore.first_look(biopsies))
    run.table("feature_statistics", lambda: explore.describe_features(samples))
    run.table("anchor_distances", lambda: explore.anchor_distances(scaled))

    get_distances = cache(lambda: FeatureDistances.fit(scaled, N_FEATURES))
    run.table("feature_heatmap", lambda: get_distances().heatmap(spark))
    run.table("feature_dendrogram", lambda: get_distances().dendrogram(spark))
    run.table(
        "feature_clusters",
        lambda: get_distances().clusters(spark, explore.N_FEATURE_CLUSTERS),
    )

    pca = run.saved(
        "pca", PrincipalComponents, lambda: PrincipalComponents.fit(scaled, N_FEATURES)
    )
    run.table("pca_variance", lambda: pca.variance_table(spark))
    scores = run.table("pca_scores", lambda: explore.compute_pca_scores(scaled, pca))
    run.table("pca_boxplots", lambda: explore.compute_pca_boxplot_stats(scores))


def _compare_models(
    run: Run, sets: SampleSets, search: ForestTuningConfig
) -> DataFrame:
    """Return ``model, setting, resampled_accuracy, n_test, test_accuracy`` for each classifier.

    Tuning never uses the test set. The models run concurrently; if one fails, the others still
    write their results.
    """

    def evaluate(model_name: str, predict: Callable[[], DataFrame]) -> tuple:
        return tuple(
            accuracy_report(run.table(f"{model_name}/predictions", predict)).collect()[
                0
            ]
        )

    def tune_and_evaluate(
        model_name: str, param_name: str | None, tune: Callable, predict: Callable
    ) -> tuple:
        best = get_best_row(run.table(f"{model_name}/tuning", tune))
        param_value = float(best[param_name]) if param_name else None
        return (
            param_value,
            best["accuracy"],
            *evaluate(model_name, lambda: predict(best)),
        )

    def evaluate_kmeans() -> tuple:
        return (
            None,
            None,
            *evaluate("kmeans", lambda: classify.classify_by_kmeans(sets)),
        )

    penalties = [Penalty(), *PENALTY_GRID]
    get_logistic_tuning = compute_once(
        lambda: tune_logistic(sets.train, N_FEATURES, penalties, RESAMPLES)
    )

    def evaluate_logistic(model_name: str, alpha: int, regularized: bool) -> tuple:
        matches_model = (F.col("alpha") == alpha) & ((F.col("lam") > 0) == regularized)
        return tune_and_evaluate(
            model_name,
            "lam" if regularized else None,
            lambda: mark_best_penalties(get_logistic_tuning().where(matches_model)),
            lambda best: classify.classify_by_logistic(
                sets, Penalty(alpha, best["lam"])
            ),
        )

    def predict_knn(best: Row) -> DataFrame:
        return knn_classify(sets.train, sets.test, best["k"])

    def tune_forest() -> DataFrame:
        return search.tune(sets.train, run.section("forest/search"))

    def predict_forest(best: Row) -> DataFrame:
        forest = run.saved(
            "forest/model", Forest, lambda: search.grow(sets.train, best["mtry"])
        )
        return classify.classify_by_forest(forest, sets.test)

    tasks = {
        "kmeans": evaluate_kmeans,
        "logistic": lambda: evaluate_logistic("logistic", RIDGE, regularized=False),
        "ridge": lambda: evaluate_logistic("ridge", RIDGE, regularized=True),
        "lasso": lambda: evaluate_logistic("lasso", LASSO, regularized=True),
        "knn": lambda: tune_and_evaluate(
            "knn", "k", lambda: tune_knn(sets.train), predict_knn
        ),
        "forest": lambda: tune_and_evaluate(
            "forest", "mtry", tune_forest, predict_forest
        ),
    }
    return create_local_df(
        run.spark,
        [
            (model_name, *metrics)
            for model_name, metrics in run_concurrently(run.spark, tasks).items()
        ],
        "model string, setting double, resampled_accuracy double, n_test bigint, "
        "test_accuracy double",
    )
