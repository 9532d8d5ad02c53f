"""Resumable grid search over ``mtry``, the number of features a forest considers per split."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.numeric import round_for_comparison
from foldwise.models.trees.binning import Binning, bin_matrix
from foldwise.models.trees.finished import GrownPlot
from foldwise.models.trees.forest import (
    ForestOptions,
    fit_forests,
    summed_support,
    winner,
)
from foldwise.models.trees.growth import Grove
from foldwise.models.trees.nodes import GrowthRule
from foldwise.models.trees.out_of_bag import OutOfBagEvaluator
from foldwise.models.trees.plots import Plot, in_plots, plan_stands
from foldwise.operators.batches import as_vectors
from foldwise.operators.evaluation import accuracy, mark_best, resample_summary
from foldwise.operators.sampling import bootstrap_weights
from foldwise.session import materialize, parallelism, create_local_df, tidy
from foldwise.sources.outputs import Run, list_dir, publish_table

MTRY_GRID = tuple(range(1, 10))

_VOTES_SCHEMA = "resample int, sample_id bigint, label smallint, support array<bigint>"
_VOTES_ARROW_SCHEMA = pa.schema(
    {
        "resample": pa.int32(),
        "sample_id": pa.int64(),
        "label": pa.int16(),
        "support": pa.list_(pa.int64()),
    }
)


def tune_forest(
    train_df: DataFrame,
    n_features: int,
    mtrys: Sequence[int] = MTRY_GRID,
    n_resamples: int = 25,
    options: ForestOptions = ForestOptions(),
    checkpoint: Run | None = None,
) -> DataFrame:
    """Evaluate each ``mtry`` on the held-out rows of a shared set of bootstrap resamples.

    Returns ``mtry, n_resamples, n_trees``, the columns of ``resample_summary`` and ``is_best``.

    The rows are binned once. Forests are trained in batches just large enough to saturate the
    cluster, and each task scores its held-out rows with the subtrees it has just trained, so trees
    are never persisted or transferred. The binned rows and each batch's confusion counts are
    written to ``checkpoint``. Rerunning with the same checkpoint trains only the missing forests,
    even on a cluster of a different size.
    """
    spark = train_df.sparkSession
    checkpoint = checkpoint or Run.open(spark, "forest_search", None)

    def build_binned_rows() -> DataFrame:
        samples_df = train_df.select("sample_id", "diagnosis", "features")
        binning = Binning.fit(samples_df, n_features, options.n_bins)
        binned_df = binning.training_rows(
            samples_df, options.classes, samples_df.count()
        )
        weighted_df = bootstrap_weights(binned_df, n_resamples, "sample_id")
        return weighted_df.withColumn(
            "weights", F.col("weights").cast("array<tinyint>")
        )

    @tidy
    def write_counts(mtry: int, batch: range) -> None:
        groves = options.groves(
            GrowthRule(min(mtry, n_features), n_features), batch, n_rows, n_cores
        )
        counts_df = _compute_confusion_counts(binned_df, groves, options).withColumn(
            "mtry", F.lit(mtry)
        )
        publish_table(counts_df, checkpoint.path(f"mtry-{mtry}-until-{batch.stop}"))

    binned_df = checkpoint.table("rows", build_binned_rows)
    n_cores = parallelism(spark)
    n_rows = max(binned_df.count(), 1)
    dir_listing = " ".join(list_dir(spark, checkpoint.folder))
    batch_size = _get_forest_batch_size(n_resamples, n_rows, n_cores, options)
    for mtry in mtrys:
        n_completed = max(
            map(int, re.findall(rf"mtry-{mtry}-until-(\d+)", dir_listing)), default=0
        )
        for start in range(n_completed, n_resamples, batch_size):
            write_counts(mtry, range(start, min(start + batch_size, n_resamples)))

    table_names = (
        name for name in list_dir(spark, checkpoint.folder) if name.startswith("mtry-")
    )
    counts_df = spark.read.parquet(*map(checkpoint.path, table_names))
    summary_df = resample_summary(
        counts_df, ["mtry"], "resample", "label", weight="count"
    )
    grid_rows = [(mtry, n_resamples, options.n_trees) for mtry in mtrys]
    grid_df = create_local_df(
        spark, grid_rows, "mtry int, n_resamples int, n_trees int"
    )
    return mark_best(
        grid_df.join(summary_df, "mtry", "left"),
        [round_for_comparison("accuracy").desc(), "mtry"],
    )


def tune_out_of_bag(
    train_df: DataFrame,
    n_features: int,
    mtrys: Sequence[int] = MTRY_GRID,
    options: ForestOptions = ForestOptions(),
) -> DataFrame:
    """Evaluate each ``mtry`` by the out-of-bag accuracy of a single forest, without resampling.

    Returns ``mtry, n_judged, oob_accuracy, is_best``. All forests use the same bootstrap samples,
    so they differ only in ``mtry``.
    """
    forests = fit_forests(train_df, n_features, mtrys, options)

    @tidy
    def evaluate_next_forest() -> tuple:
        scored_df = (
            OutOfBagEvaluator.of(next(forests), train_df)
            .predictions()
            .where(F.col("n_judges") > 0)
        )
        return tuple(scored_df.agg(F.count("*"), accuracy()).first())

    with closing(forests):
        rows = [(mtry, *evaluate_next_forest()) for mtry in mtrys]
    results_df = create_local_df(
        train_df.sparkSession, rows, "mtry int, n_judged bigint, oob_accuracy double"
    )
    return mark_best(results_df, [F.desc("oob_accuracy"), "mtry"])


def _get_forest_batch_size(
    n_resamples: int, n_rows: int, n_cores: int, options: ForestOptions
) -> int:
    """Return the number of forests to train per batch.

    Uses a single batch if all forests fit. Otherwise, picks the size that fills the cores with the
    fewest groves, because each grove needs its own copy of the rows.
    """
    max_batch_size = max(
        n_cores * options.limits.plot_entries // (options.n_trees * n_rows), 1
    )
    if n_resamples <= max_batch_size:
        return max_batch_size
    return max(range(max_batch_size, 0, -1), key=lambda size: math.gcd(n_cores, size))


def _compute_confusion_counts(
    binned_df: DataFrame, groves: Sequence[Grove], options: ForestOptions
) -> DataFrame:
    """Return ``resample, label, predicted, count`` over each resample's held-out rows."""

    def sum_votes(votes_df: DataFrame) -> DataFrame:
        return votes_df.groupBy("resample", "sample_id", "label").agg(
            summed_support(options.classes)
        )

    partial_dfs = [
        materialize(
            sum_votes(_compute_held_out_votes(binned_df, plots, options)),
            drop_shuffle_files=True,
        )
        for plots, _ in plan_stands(binned_df, groves, options.limits)
    ]
    predicted = winner(range(max(len(options.classes), 1)), F.col("support")).alias(
        "predicted"
    )
    return (
        sum_votes(reduce(DataFrame.union, partial_dfs))
        .groupBy("resample", "label", predicted)
        .count()
    )


def _compute_held_out_votes(
    binned_df: DataFrame, plots: Sequence[Plot], options: ForestOptions
) -> DataFrame:
    """Return each plot's per-class support for its held-out rows.

    Settled plots need no training rows, so they score each partition in place without a shuffle.
    """

    def score_held_out(plot: Plot, fitted_plot: GrownPlot, rows: pa.Table) -> pa.Table:
        is_held_out = plot.grove.copies(rows) == 0
        row_idx, support = fitted_plot.support(bin_matrix(rows)[is_held_out])
        scored = rows.select(["sample_id", "label"]).filter(is_held_out).take(row_idx)
        resample = pa.repeat(plot.grove.resample, len(row_idx))
        return pa.table(
            [resample, *scored.columns, as_vectors(support)], schema=_VOTES_ARROW_SCHEMA
        )

    def fit_and_score(plot_idx: int, rows: pa.Table | None) -> pa.Table:
        if rows is None:
            return _VOTES_ARROW_SCHEMA.empty_table()
        return score_held_out(plots[plot_idx], plots[plot_idx].grow(rows)[0], rows)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted_plots = [plot.grow(None)[0] for plot in settled_plots]
        for batch in filter(len, batches):
            for plot_pair in zip(settled_plots, fitted_plots):
                yield from score_held_out(*plot_pair, pa.table(batch)).to_batches()

    settled_plots = [plot for plot in plots if plot.is_settled]
    votes_df = in_plots(binned_df, plots, fit_and_score, _VOTES_SCHEMA, options.limits)
    return (
        votes_df.union(binned_df.mapInArrow(score_partition, _VOTES_SCHEMA))
        if settled_plots
        else votes_df
    )
