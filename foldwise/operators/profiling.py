"""Summary statistics for exploratory data profiling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from foldwise.functions.numeric import is_finite
from foldwise.operators.quantiles import QUARTILES, exact_quantiles
from foldwise.session import materialize, create_local_df

# Whiskers extend to the furthest value within this many interquartile ranges of the box.
WHISKER_IQR_MULTIPLIER = 1.5

_SKETCH_BITS = 14
_SKETCH_BUCKETS = 512

_SUMMARY_SCHEMA = (
    "column_name string, n_values bigint, n_missing bigint, min_value double, q1 double, "
    "median double, mean double, q3 double, max_value double"
)


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return df.agg(
        F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's value counts, range, mean and exact quartiles.

    Null and non-finite values count as missing and are excluded from the statistics.
    """
    long_df = df.select(
        F.posexplode(F.array(*[F.col(name).cast("double") for name in columns]))
    )
    distributions = exact_quantiles(
        long_df.where(is_finite(F.col("col"))), "pos", "col"
    )
    n_rows = df.count()

    def summarize_column(position: int) -> tuple:
        if position not in distributions:
            return (0, n_rows, *[None] * 6)
        stats = distributions[position]
        q1, median, q3 = stats.quantiles
        counts = stats.count, n_rows - stats.count
        return (*counts, stats.minimum, q1, median, stats.mean, q3, stats.maximum)

    summary_rows = [
        (name, *summarize_column(position)) for position, name in enumerate(columns)
    ]
    return create_local_df(df.sparkSession, summary_rows, _SUMMARY_SCHEMA)


def missing_counts(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Return ``n_values`` and ``n_missing`` per column, optionally weighted by ``weight_col``."""
    counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            weighted_count(F.col(name).isNotNull(), weight_col).alias("n_values"),
            weighted_count(F.col(name).isNull(), weight_col).alias("n_missing"),
        )
        for name in columns
    ]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def column_summary(df: DataFrame) -> DataFrame:
    """Return ``numeric_summary`` for numeric columns and ``missing_counts`` for the rest."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    other_cols = [name for name in df.columns if name not in numeric_cols]
    summary_df = create_local_df(df.sparkSession, [], _SUMMARY_SCHEMA)
    if numeric_cols:
        summary_df = numeric_summary(df, numeric_cols)
    if other_cols:
        summary_df = summary_df.unionByName(
            missing_counts(df, other_cols), allowMissingColumns=True
        )
    return summary_df


def weighted_count(condition: Column, weight_col: str | None = None) -> Column:
    """Count the rows matching ``condition``, optionally weighted by ``weight_col``; never null."""
    if weight_col is None:
        return F.count_if(condition)
    return F.coalesce(F.sum(F.when(condition, F.col(weight_col))), F.lit(0))


def contained_tags(text: Column, tags: Sequence[str]) -> Column:
    """Return an array of the ``tags`` that are case-sensitive substrings of ``text``."""
    return F.array_compact(F.array(*[F.when(text.contains(tag), tag) for tag in tags]))


def tag_counts(
    df: DataFrame, column: str, patterns: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Count the rows whose ``column`` matches each regex, as ``tag, count``, including zeros."""
    counts = [
        F.struct(
            F.lit(pattern).alias("tag"),
            weighted_count(F.col(column).rlike(pattern), weight_col).alias("count"),
        )
        for pattern in patterns
    ]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def class_share(df: DataFrame, label_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` and ``class_share`` per class and ``by`` group. Assumes few classes."""
    class_counts_df = df.groupBy(*by, label_col).agg(F.count("*").alias("n_rows"))
    groups_df = class_counts_df.groupBy(*by).agg(
        F.sum("n_rows").alias("total"),
        F.collect_list(F.struct(label_col, "n_rows")).alias("classes"),
    )
    return groups_df.select(*by, "total", F.inline("classes")).select(
        *by,
        label_col,
        "n_rows",
        (F.col("n_rows") / F.col("total")).alias("class_share"),
    )


def group_members(df: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Collect each group's sorted ``members``. For small tables, such as one row per feature."""
    return df.groupBy(group_col).agg(
        F.array_sort(F.collect_list(member_col)).alias("members")
    )


def group_mean_histogram(
    df: DataFrame, key: str, value_col: str, bins: int = 30, min_count: int = 0
) -> DataFrame:
    """Return a histogram of group means, with equal-width bins from the lowest to the highest.

    There is one row per ``bin``, including empty ones, with its edges, ``n_groups`` and
    ``n_large_groups``, the number of groups with at least ``min_count`` rows.
    """
    means_df = materialize(
        df.groupBy(key).agg(F.avg(value_col).alias("mean"), F.count("*").alias("n"))
    )
    low, high = means_df.agg(F.min("mean"), F.max("mean")).collect()[0]
    mean_range = 0.0 if low is None else high - low
    edges_df = create_local_df(
        df.sparkSession,
        [
            (i + 1, low + i * mean_range / bins, low + (i + 1) * mean_range / bins)
            for i in range(0 if low is None else bins)
        ],
        "bin int, lower_edge double, upper_edge double",
    )
    # The epsilon keeps a mean that lies on a bin edge in the upper bin despite rounding error.
    bin_index = (
        F.floor(bins * (F.col("mean") - low) / mean_range + 1e-9)
        if mean_range
        else F.lit(0)
    )
    counts_df = means_df.groupBy(
        F.least(bin_index + 1, F.lit(bins)).cast("int").alias("bin")
    ).agg(
        F.count("*").alias("n_groups"),
        F.count_if(F.col("n") >= min_count).alias("n_large_groups"),
    )
    return edges_df.join(counts_df, "bin", "left").fillna(
        0, ["n_groups", "n_large_groups"]
    )


def boxplot_stats(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's size, exact quartiles, whiskers and outlier count. Assumes few groups."""
    keyed_df = df.select(F.struct(*keys).alias("group"), value_col)
    distributions = exact_quantiles(keyed_df, "group", value_col)
    quartiles_df = create_local_df(
        df.sparkSession,
        [(group, *stats.quantiles) for group, stats in distributions.items()],
        f"group {keyed_df.schema['group'].dataType.simpleString()}, "
        "q1 double, median double, q3 double",
    )
    fence_offset = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_inlier = F.col(value_col).between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    stats_df = (
        keyed_df.join(F.broadcast(quartiles_df), "group")
        .groupBy(
            *[F.col("group")[key].alias(key) for key in keys], "q1", "median", "q3"
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.min(F.when(is_inlier, F.col(value_col))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col(value_col))).alias("whisker_high"),
            F.count_if(~is_inlier).alias("n_outliers"),
        )
    )
    return stats_df.select(
        *keys,
        "n_rows",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "n_outliers",
    )


def approx_distinct(df: DataFrame, key: str, columns: Mapping[str, str]) -> DataFrame:
    """Return the exact ``n_rows`` and approximate distinct counts per ``key``.

    ``columns`` maps each output name to the column to count. Estimates are exact up to 16,384, have
    a standard error of 0.8% above that, and depend only on the set of values. Sketches are merged
    in two stages so that no single task receives all of them.
    """
    bucket = (F.spark_partition_id() % _SKETCH_BUCKETS).alias("_lane")
    sketches = [
        F.theta_sketch_agg(c, _SKETCH_BITS).alias(name) for name, c in columns.items()
    ]
    merged = {name: F.theta_union_agg(name, _SKETCH_BITS) for name in columns}
    estimates = [
        F.theta_sketch_estimate(sketch).alias(name) for name, sketch in merged.items()
    ]
    n_rows = F.count("*").alias("n_rows")
    partial_df = df.select("*", bucket).groupBy(key, "_lane").agg(n_rows, *sketches)
    return partial_df.groupBy(key).agg(F.sum("n_rows").alias("n_rows"), *estimates)


def approx_quartiles(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_error: float = 0.0005
) -> DataFrame:
    """Return each group's size, range and quartiles, accurate to a relative ``rank_error``."""
    quartiles = F.percentile_approx(value_col, list(QUARTILES), round(1 / rank_error))
    return df.groupBy(*keys).agg(
        F.count(value_col).alias("n_rows"),
        F.min(value_col).alias("min_value"),
        *[quartiles[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))],
        F.max(value_col).alias("max_value"),
    )
