"""Regression and classification metrics, and helpers for model selection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from foldwise.operators.ranking import with_running_totals
from foldwise.session import create_local_df


def rmse(
    label: Column | str = "rating", prediction: Column | str = "prediction"
) -> Column:
    """Return an aggregate expression for the root mean squared error.

    The result is null for empty input, and also if any error is null or NaN, because skipping the
    rows that a model cannot predict would make its score overly optimistic.
    """
    label, prediction = (
        F.col(c) if isinstance(c, str) else c for c in (label, prediction)
    )
    error = label - prediction
    squared_error = F.coalesce((error * error).cast("double"), F.lit(float("nan")))
    return F.nanvl(
        F.sqrt(F.try_divide(F.sum(squared_error), F.count("*"))), F.lit(None)
    )


def rmse_report(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``n_scored`` and the ``rmse`` of ``prediction`` against ``rating``."""
    return scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_scored"), rmse().alias("rmse")
    )


def compare_rmse(
    scored_df: DataFrame, key_col: str, predictions: Mapping[object, Column]
) -> DataFrame:
    """Return ``<key_col>, n_test, rmse`` for each prediction of ``rating``, in a single scan."""
    rmse_exprs = [rmse(prediction=column) for column in predictions.values()]
    totals_df = scored_df.agg(
        F.count("*").alias("n_test"), F.array(*rmse_exprs).alias("errors")
    )
    return totals_df.select(
        "n_test", F.posexplode("errors").alias("position", "rmse")
    ).select(
        F.lit(list(predictions))[F.col("position")].alias(key_col), "n_test", "rmse"
    )


def accuracy(label: str = "diagnosis", prediction: str = "predicted") -> Column:
    """Return an aggregate expression for accuracy. Null predictions count as incorrect."""
    return F.try_divide(F.count_if(F.col(label) == F.col(prediction)), F.count("*"))


def accuracy_report(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``n_test`` and the ``accuracy`` of ``predicted`` against ``diagnosis``."""
    return scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_test"), accuracy().alias("accuracy")
    )


def roc_table(scored_df: DataFrame, score: Column, is_positive: Column) -> DataFrame:
    """Return confusion counts, ``sensitivity`` and ``specificity`` per ``cutoff`` from 0 to 100.

    A row is predicted positive if its score exceeds ``cutoff / 100``. ``auc`` is the exact fraction
    of positive-negative pairs in which the positive row scores higher, with ties counting as half.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    score_counts_df = scored_df.groupBy(score.alias("score")).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )
    cumulative_df = with_running_totals(
        score_counts_df, ["score"], {"negatives_so_far": negatives}
    )
    concordant_pairs = positives * (F.col("negatives_so_far") - negatives / 2)
    exceeded_cutoffs = F.filter(
        F.sequence(F.lit(0), F.lit(100)), lambda c: F.col("score") > c / 100
    )
    sums = F.sum(positives), F.sum(negatives), F.sum(concordant_pairs)
    buckets = cumulative_df.groupBy(F.size(exceeded_cutoffs)).agg(*sums).collect()
    n_positive, n_negative, n_concordant = (
        sum(bucket[i] for bucket in buckets) for i in (1, 2, 3)
    )

    def safe_divide(numerator: float, denominator: int) -> float | None:
        return numerator / denominator if denominator else None

    rows = []
    for cutoff in range(101):
        tp, fp = (
            sum(bucket[i] for bucket in buckets if bucket[0] > cutoff) for i in (1, 2)
        )
        counts = tp, n_positive - tp, fp, n_negative - fp
        rates = safe_divide(tp, n_positive), safe_divide(n_negative - fp, n_negative)
        rows.append(
            (
                cutoff,
                *counts,
                *rates,
                safe_divide(n_concordant, n_positive * n_negative),
            )
        )
    return create_local_df(
        scored_df.sparkSession,
        rows,
        "cutoff int, tp bigint, fn bigint, fp bigint, tn bigint, "
        "sensitivity double, specificity double, auc double",
    )


def resample_summary(
    scored_df: DataFrame,
    param_cols: Sequence[str],
    resample_col: str,
    label: str = "diagnosis",
    prediction: str = "predicted",
    weight: str | None = None,
) -> DataFrame:
    """Summarize accuracy and Cohen's kappa across resamples for each parameter combination.

    Returns the mean and sample standard deviation of each metric. Resamples are weighted equally,
    regardless of size, and are excluded from kappa when their chance agreement is 1. Each row counts
    ``weight`` times, so pre-aggregated confusion counts are also valid input.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    confusion_df = scored_df.groupBy(*param_cols, resample_col, label, prediction).agg(
        F.sum(row_weight).cast("double").alias("n")
    )
    cell = F.struct(
        F.col(label).alias("truth"), F.col(prediction).alias("predicted"), "n"
    )
    matrices_df = confusion_df.groupBy(*param_cols, resample_col).agg(
        F.sum("n").alias("total"), F.collect_list(cell).alias("cells")
    )

    def sum_cells(value_fn) -> Column:
        return F.aggregate(
            "cells",
            F.lit(0.0),
            lambda acc, c: acc + F.coalesce(value_fn(c), F.lit(0.0)),
        )

    total = F.col("total")
    n_correct = sum_cells(lambda c: F.when(c["truth"] == c["predicted"], c["n"]))
    chance_agreement = sum_cells(
        lambda a: a["n"]
        * sum_cells(lambda b: F.when(a["truth"] == b["predicted"], b["n"]))
    )
    metrics_df = matrices_df.select(
        *param_cols,
        F.try_divide(n_correct, total).alias("right"),
        F.try_divide(
            n_correct * total - chance_agreement, total * total - chance_agreement
        ).alias("beyond_chance"),
    )
    return metrics_df.groupBy(*param_cols).agg(
        F.avg("right").alias("accuracy"),
        F.avg("beyond_chance").alias("kappa"),
        F.stddev_samp("right").alias("accuracy_sd"),
        F.stddev_samp("beyond_chance").alias("kappa_sd"),
    )


def mark_best(
    results_df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``is_best`` to a table with one row per setting: true for the first by ``order_by``."""
    rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return results_df.withColumn("is_best", rank == 1)


def get_best_row(results_df: DataFrame) -> Row:
    """Return the single row flagged by ``mark_best``."""
    (best,) = results_df.where("is_best").collect()
    return best
