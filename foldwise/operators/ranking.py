"""Row numbering, running totals and top-k queries that never sort a whole table in one task."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.operators.joins import lookup
from foldwise.session import materialize, create_local_df, materialize_as_parquet


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort ``df``, adding a partition ID and an increasing row ID.

    Materialize the result so that both IDs stay stable.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return sorted_df.withColumns(id_cols)


def with_positions(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    group_col: str | None = None,
) -> DataFrame:
    """Set ``output_col`` to each row's zero-based position when sorted by ``order_by``.

    ``group_col`` names a low-cardinality, non-null column, such as a class label, whose groups are
    numbered separately. Only one count per partition and group is collected to the driver.
    """
    keys = [group_col, "_range"] if group_col else ["_range"]
    sorted_df = materialize_as_parquet(
        _range_partition_and_sort(df, [*keys[:-1], *order_by]).drop(output_col)
    )
    partition_stats = (
        sorted_df.groupBy(*keys).agg(F.min("_serial"), F.count("*")).collect()
    )
    running_counts, offsets = Counter(), []
    for *group, partition_id, first_row_id, n_rows in sorted(partition_stats):
        offsets.append(
            (*group, partition_id, running_counts[tuple(group)] - first_row_id)
        )
        running_counts[tuple(group)] += n_rows
    schema = sorted_df.select(*keys, F.col("_serial").alias("_offset")).schema.toDDL()
    return sorted_df.join(
        F.broadcast(create_local_df(df.sparkSession, offsets, schema)), keys
    ).select(
        *df.drop(output_col).columns,
        (F.col("_serial") + F.col("_offset")).alias(output_col),
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum, including the current row, of each integer column in ``amounts``."""
    sorted_df = materialize(
        _range_partition_and_sort(df.withColumns(dict(amounts)), order_by)
    )
    partition_sums = (
        sorted_df.groupBy("_range")
        .agg(*[F.sum(name).alias(name) for name in amounts])
        .collect()
    )
    running_sums, offsets = defaultdict(int), []
    for row in sorted(partition_sums):
        offsets.append((row["_range"], [running_sums[name] for name in amounts]))
        for name in amounts:
            running_sums[name] += row[name] or 0
    offsets_df = create_local_df(
        df.sparkSession, offsets, "_range int, _before array<bigint>"
    )
    window = (
        Window.partitionBy("_range")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_sums = F.col("_before")
    totals = {
        name: prior_sums[i] + F.sum(name).over(window) for i, name in enumerate(amounts)
    }
    joined_df = sorted_df.join(F.broadcast(offsets_df), "_range")
    return joined_df.withColumns(totals).select(*df.columns, *amounts)


def dense_index(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Return each distinct ``key`` with its zero-based index in ascending order."""
    return with_positions(df.select(key).distinct(), [key], output_col)


def top_k(df: DataFrame, k: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first ``k`` rows by ``order_by`` with a 1-based ``place``, truncating ties."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    df: DataFrame, k: int, order_by: Sequence[Column | str], group_cols: Sequence[str]
) -> DataFrame:
    """Return ``top_k`` per group. Each task limits its groups to ``k`` rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= k)


def top_with_ties(
    df: DataFrame, n: int, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each group's top ``n`` rows by ``value_col``, including ties, ranked in ``place``.

    Ranks are computed on the distinct values, so any number of tied rows stays distributed across
    tasks. ``df`` is read twice.
    """
    keyed_df = df.withColumn("_level", F.struct(*group_cols, value_col))
    desc_window = Window.partitionBy(
        *[F.col("_level")[name] for name in group_cols]
    ).orderBy(F.col("_level")[value_col].desc())
    ranks_df = (
        keyed_df.groupBy("_level")
        .count()
        .withColumn("_step", F.row_number().over(desc_window))
        .where(F.col("_step") <= n)
        .withColumn("place", F.sum("count").over(desc_window) - F.col("count") + 1)
        .where(F.col("place") <= n)
        .select("_level", F.col("place").cast("int"))
    )
    return lookup(keyed_df, materialize(ranks_df), "_level", "inner").drop("_level")
