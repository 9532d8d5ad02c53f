"""Jobs that train and tune individual classifiers on standardized features."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.models.centroids import Centroids, fit_kmeans
from foldwise.models.knn import knn_classify, list_neighbors, tune_knn, votes_of_others
from foldwise.models.logistic import (
    PENALTY_GRID,
    LogisticModel,
    Penalty,
    fit_logistic_path,
    mark_best_penalties,
    tune_logistic,
)
from foldwise.models.scaling import FeatureScaler
from foldwise.models.trees.decision_tree import DecisionTree
from foldwise.models.trees.forest import (
    Forest,
    ForestOptions,
    feature_importance,
    fit_forest,
)
from foldwise.models.trees.tuning import MTRY_GRID, tune_forest
from foldwise.operators.evaluation import accuracy_report, get_best_row, roc_table
from foldwise.plans.biopsies.samples import (
    RESAMPLES,
    SampleSets,
    read_samples,
    read_scaled_samples,
    read_scaled_sets,
)
from foldwise.session import materialize, create_local_df, repartition_if_small, tidy
from foldwise.sources.datasets import is_malignant
from foldwise.sources.outputs import Run
from foldwise.sources.tables import N_FEATURES

N_NEIGHBORS = 11
DEFAULT_MTRY = 5
# Radius of the approximate nearest neighbor search, as a fraction of the exact search radius.
# This value gives about 99% recall.
APPROXIMATE_REACH = 0.5

_PREDICTION_COLUMNS = ("sample_id", "diagnosis", "p_malignant", "predicted")


@dataclass(frozen=True)
class ForestTuningConfig:
    """Grid search settings for ``mtry``: ``resamples`` forests of ``tuning_trees`` trees per value.

    The best model is refit on the full training set with ``final_trees`` trees.
    """

    mtrys: Sequence[int] = MTRY_GRID
    resamples: int = RESAMPLES
    tuning_trees: int = 500
    final_trees: int = 500

    def tune(self, train_df: DataFrame, checkpoint: Run | None = None) -> DataFrame:
        """Return the tuning results, saving those of each completed forest to ``checkpoint``."""
        options = ForestOptions(self.tuning_trees)
        return tune_forest(
            train_df, N_FEATURES, self.mtrys, self.resamples, options, checkpoint
        )

    def grow(self, train_df: DataFrame, mtry: int) -> Forest:
        """Fit the final forest."""
        return fit_forest(train_df, N_FEATURES, mtry, ForestOptions(self.final_trees))


def classify_by_kmeans(
    sets: SampleSets, cluster_labels: Mapping[int, str] | None = None
) -> DataFrame:
    """Fit two k-means clusters on the training set, label them, and classify the test samples.

    Each cluster is labeled with its majority diagnosis, or from ``cluster_labels`` if given, where
    cluster 1 is the one whose centroid has the smaller feature sum.
    """
    centroids = fit_kmeans(sets.train, [2])[2]
    if cluster_labels:
        centroids = centroids.by_rising_sum().labelled_as(cluster_labels)
    else:
        centroids = centroids.labelled_by(sets.train)
    assigned_df = centroids.transform(sets.test).withColumnRenamed(
        "centre_no", "cluster_no"
    )
    return assigned_df.select("sample_id", "diagnosis", "cluster_no", "predicted")


def classify_by_logistic(sets: SampleSets, penalty: Penalty = Penalty()) -> DataFrame:
    """Fit a logistic regression on the training set and score the test samples."""
    model = LogisticModel.fit(sets.train, N_FEATURES, penalty)
    return model.transform(sets.test).select(*_PREDICTION_COLUMNS)


def classify_by_forest(forest: Forest, samples_df: DataFrame) -> DataFrame:
    """Score samples with a single random forest."""
    scored_df = forest.transform(samples_df).withColumn(
        "p_malignant", F.col("support")[1]
    )
    return scored_df.select(*_PREDICTION_COLUMNS)


def sweep_kmeans(sets: SampleSets, k_values: Sequence[int] = range(1, 6)) -> DataFrame:
    """Return ``k, n_test, accuracy, within_ss``, scaling the training and test sets separately."""
    train_df, test_df = (
        materialize(FeatureScaler.fit(df).transform(df))
        for df in (sets.train, sets.test)
    )
    combined_df = SampleSets(train_df, test_df).labelled()
    assigned_dfs = (
        centroids.labelled_by(train_df).transform(combined_df).withColumn("k", F.lit(k))
        for k, centroids in fit_kmeans(train_df, k_values).items()
    )
    is_test = F.col("split") == "test"
    is_correct = F.col("predicted") == F.col("diagnosis")
    results_df = (
        reduce(DataFrame.union, assigned_dfs)
        .groupBy("k")
        .agg(
            F.count_if(is_test).alias("n_test"),
            F.try_divide(F.count_if(is_test & is_correct), F.count_if(is_test)).alias(
                "accuracy"
            ),
            F.sum(F.when(~is_test, F.col("distance") ** 2)).alias("within_ss"),
        )
    )
    k_values_df = create_local_df(
        train_df.sparkSession, [(k,) for k in k_values], "k int"
    )
    return k_values_df.join(results_df, "k", "left").fillna(0, ["n_test"])


def write_predictions(run: Run, predict_fn: Callable[[], DataFrame]) -> DataFrame:
    """Write a classifier's test ``predictions`` and ``score`` tables and return the predictions."""
    predictions_df = run.table("predictions", predict_fn)
    run.table("score", lambda: accuracy_report(predictions_df))
    return predictions_df


@tidy
def kmeans_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group all samples into two k-means clusters, without using their diagnoses.

    Cluster 1 contains the lowest ``sample_id``. ``distance`` is measured to the cluster centroid.
    The ``scaling`` and ``centres`` outputs are saved so new samples can be assigned consistently.
    """
    run = Run.over_tables(spark, "kmeans_clusters", out_dir, data_dir, "biopsies")
    raw_df = read_samples(spark, data_dir)
    scaler = run.saved("scaling", FeatureScaler, lambda: FeatureScaler.fit(raw_df))
    samples_df = materialize(
        scaler.transform(repartition_if_small(raw_df, "sample_id"))
    )
    assigned_df = fit_kmeans(samples_df, [2], tolerance=1e-9)[2].transform(samples_df)
    first_cluster = assigned_df.agg(F.min_by("centre_no", "sample_id")).collect()[0][0]
    cluster = F.when(F.col("centre_no") == first_cluster, 1).otherwise(2)
    centroids = run.saved(
        "centres", Centroids, lambda: Centroids.of_groups(assigned_df, cluster)
    )
    distance = F.try_element_at(centroids.distances(), cluster)
    return assigned_df.select(
        "sample_id", cluster.alias("cluster_no"), distance.alias("distance")
    )


@tidy
def nearest_centroid_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each test sample to the nearest class centroid of the training set."""
    sets = read_scaled_sets(spark, data_dir)
    return Centroids.of_classes(sets.train).transform(sets.test).drop("features")


@tidy
def kmeans_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify the test samples using two k-means clusters fit on the training set."""
    run = Run.over_tables(spark, "kmeans_classifier", out_dir, data_dir, "biopsies")
    return write_predictions(
        run, lambda: classify_by_kmeans(read_scaled_sets(spark, data_dir))
    )


@tidy
def kmeans_accuracy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means classifier's test accuracy for k from 1 to 5."""
    return sweep_kmeans(SampleSets.split(read_samples(spark, data_dir)))


@tidy
def logistic_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit an unpenalized logistic regression and classify the test samples."""
    run = Run.over_tables(spark, "logistic_predictions", out_dir, data_dir, "biopsies")
    return write_predictions(
        run, lambda: classify_by_logistic(read_scaled_sets(spark, data_dir))
    )


@tidy
def logistic_bootstrap_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unpenalized logistic accuracy and kappa on 25 resamples of the training set."""
    train_df = read_scaled_sets(spark, data_dir).train
    return tune_logistic(train_df, N_FEATURES, [Penalty()], RESAMPLES).drop(
        "alpha", "lam"
    )


@tidy
def penalized_logistic_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ridge and lasso coefficients at ten penalties; ``feature_no`` 0 is the intercept."""
    path = fit_logistic_path(
        read_scaled_samples(spark, data_dir), N_FEATURES, PENALTY_GRID
    )
    rows = [
        (*penalty, feature_no, coefficient)
        for penalty, model in path.items()
        for feature_no, coefficient in enumerate(model.coefficients)
    ]
    return create_local_df(
        spark, rows, "alpha int, lam double, feature_no int, coefficient double"
    )


@tidy
def penalized_logistic_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ridge and lasso penalties on 25 bootstrap resamples, and flag the best of each."""
    train_df = read_scaled_sets(spark, data_dir).train
    results_df = mark_best_penalties(
        tune_logistic(train_df, N_FEATURES, PENALTY_GRID, RESAMPLES)
    )
    return results_df.withColumn("alpha", F.col("alpha").cast("int"))


@tidy
def knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test sample by majority vote of its 11 nearest neighbors, including ties."""
    sets = read_scaled_sets(spark, data_dir)
    return knn_classify(sets.train, sets.test, N_NEIGHBORS)


@tidy
def knn_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune k from 3 to 21 by 10-fold cross-validation accuracy on the training set."""
    return tune_knn(read_scaled_sets(spark, data_dir).train)


@tidy
def knn_tuned_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test samples with the best ``k`` from cross-validation on the training set."""
    sets = read_scaled_sets(spark, data_dir)
    k = get_best_row(tune_knn(sets.train))["k"]
    return knn_classify(sets.train, sets.test, k).withColumn("k", F.lit(k))


@tidy
def label_noise_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag possibly mislabeled samples by comparing each with its 11 nearest other samples.

    Ties with the 11th neighbor are included. ``is_suspect`` is true if at most 10% of the neighbors
    have the same diagnosis as the sample.
    """
    votes_df = votes_of_others(read_scaled_samples(spark, data_dir), N_NEIGHBORS)
    n_agreeing = F.try_element_at("votes", "diagnosis").alias("n_agreeing")
    counts_df = votes_df.select(
        "sample_id", "diagnosis", "n_neighbors", n_agreeing
    ).fillna(0)
    is_suspect = F.col("n_neighbors") >= F.greatest(10 * F.col("n_agreeing"), F.lit(1))
    return counts_df.withColumn("is_suspect", is_suspect)


@tidy
def approx_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each test sample's 11 nearest training samples by searching fewer index cells."""
    sets = read_scaled_sets(spark, data_dir)
    return list_neighbors(sets.train, sets.test, N_NEIGHBORS, APPROXIMATE_REACH)


@tidy
def forest_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a random forest (500 trees, five features per split) and classify the test samples."""
    run = Run.over_tables(spark, "forest_predictions", out_dir, data_dir, "biopsies")

    def predict() -> DataFrame:
        sets = read_scaled_sets(spark, data_dir)
        return classify_by_forest(
            fit_forest(sets.train, N_FEATURES, DEFAULT_MTRY), sets.test
        )

    return write_predictions(run, predict)


@tidy
def forest_mtry_tuning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    search: ForestTuningConfig = ForestTuningConfig(),
) -> DataFrame:
    """Tune the number of features tried per split by bootstrap accuracy on the training set.

    Checkpoints progress under ``search`` so a restart skips completed forests. Then writes the
    ``tuning`` results, the best ``model`` refit on the full training set, and its test results.
    """
    job_name = "forest_mtry_tuning"
    run = Run.over_tables(
        spark, job_name, out_dir, data_dir, "biopsies", settings=search
    )
    get_sets = cache(lambda: read_scaled_sets(spark, data_dir))
    tuning_df = run.table(
        "tuning", lambda: search.tune(get_sets().train, run.section("search"))
    )
    mtry = get_best_row(tuning_df)["mtry"]
    forest = run.saved("model", Forest, lambda: search.grow(get_sets().train, mtry))
    write_predictions(run, lambda: classify_by_forest(forest, get_sets().test))
    return tuning_df


@tidy
def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by random forest Gini importance and report permutation importance too."""
    sets = read_scaled_sets(spark, data_dir)
    return feature_importance(
        fit_forest(sets.train, N_FEATURES, DEFAULT_MTRY), sets.test
    )


@tidy
def decision_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a pruned decision tree and list each node's rule, class counts and fraction of rows."""
    return DecisionTree.fit(
        read_scaled_sets(spark, data_dir).train, N_FEATURES
    ).node_table(spark)


@tidy
def decision_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test samples with a pruned tree, to gauge the accuracy cost of simple rules."""
    sets = read_scaled_sets(spark, data_dir)
    return (
        DecisionTree.fit(sets.train, N_FEATURES).transform(sets.test).drop("features")
    )


@tidy
def classifier_roc_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the trade-off between false negatives and false positives for three classifiers.

    Writes the test ``scores`` of logistic regression, k-NN and random forest, and a ``report`` with
    their confusion matrix counts at thresholds in 1% steps and their ROC AUC.
    """
    run = Run.over_tables(spark, "classifier_roc_report", out_dir, data_dir, "biopsies")
    get_sets = cache(lambda: read_scaled_sets(spark, data_dir))

    def predict_knn() -> DataFrame:
        p_malignant = F.col("n_malignant") / F.greatest("n_neighbors", F.lit(1))
        return knn_classify(get_sets().train, get_sets().test, N_NEIGHBORS).withColumn(
            "p_malignant", p_malignant
        )

    def predict_forest() -> DataFrame:
        return classify_by_forest(
            fit_forest(get_sets().train, N_FEATURES, DEFAULT_MTRY), get_sets().test
        )

    def compute_roc(model_name: str, predict_fn: Callable[[], DataFrame]) -> DataFrame:
        scores_df = run.table(f"scores/{model_name}", predict_fn)
        roc_df = roc_table(scores_df, F.col("p_malignant"), is_malignant())
        return roc_df.select(F.lit(model_name).alias("model"), "*")

    def build_report() -> DataFrame:
        logistic_roc_df = compute_roc(
            "logistic", lambda: classify_by_logistic(get_sets())
        )
        return logistic_roc_df.union(compute_roc("knn", predict_knn)).union(
            compute_roc("forest", predict_forest)
        )

    return run.table("report", build_report)
