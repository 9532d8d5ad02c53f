"""Skew-tolerant joins from a large fact table to a lookup table of any size."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampType,
)

_SKEW_SAMPLE_FRACTION = 0.01
# Use a shuffle hash join up to this many bytes per partition, and a sort-merge join above it.
_MAX_HASH_JOIN_BYTES = 64 << 20
_WORD_BYTES = 8
_SIZE_UNITS = {"": 0, "k": 10, "m": 20, "g": 30, "t": 40, "p": 50}


def lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``fact_df`` to ``lookup_df`` on one column, as an inner, left, semi or anti join.

    The size of ``lookup_df`` is measured first, so it should be cheap to recompute. It is broadcast
    if it fits the session's broadcast threshold; otherwise both sides are shuffled. A key that is
    hot on one side is salted across several tasks, and the other side's matching rows are
    replicated for each salt. Hot keys are detected from a 1% sample of ``lookup_df`` and from
    ``probe``, by default a 1% sample of ``fact_df``. Sampling only affects partitioning; every row
    is joined.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    spark = fact_df.sparkSession
    strategy = _choose_join_strategy(lookup_df)
    if strategy == "broadcast":
        return fact_df.join(lookup_df.hint(strategy), on, how)

    lookup_df = lookup_df.where(F.col(on).isNotNull())
    samples = [
        _sample_facts(fact_df) if probe is None else probe,
        _sample_facts(lookup_df),
    ]
    if how in ("left_semi", "left_anti"):
        lookup_df, samples = lookup_df.select(on).distinct(), samples[:1]
    key_hash = F.xxhash64(F.col(on).try_cast(fact_df.schema.toNullable()[on].dataType))
    hot_keys = _find_hot_keys(
        [sample.select(key_hash.alias("key_hash")) for sample in samples]
    )
    if not any(hot_keys):
        return fact_df.join(lookup_df.hint(strategy), on, how)

    sides = [fact_df, lookup_df.withColumn("_found", F.lit(True))]
    salt_cols = []
    for side, side_hot_keys in enumerate(hot_keys):
        if side_hot_keys:
            salt_cols.append(salt_col := f"_salt_{side}")
            n_salts = _salt_count(key_hash, side_hot_keys)
            sides[side] = sides[side].withColumn(
                salt_col, _deterministic_salt(sides[side], n_salts)
            )
            all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
            sides[1 - side] = sides[1 - side].withColumn(salt_col, all_salts)
    joined_df = sides[0].join(sides[1].hint(strategy), [on, *salt_cols], how)
    if how == "left" and hot_keys[1]:
        # A key that is hot in the lookup table always has a match, but not necessarily for every
        # salt, so drop its unmatched replicas.
        joined_df = joined_df.where(F.col("_found") | ~key_hash.isin(*hot_keys[1]))
    return joined_df.drop(*salt_cols, "_found")


@dataclass(frozen=True)
class SaltedPartitioning:
    """A fact table partitioned by one key, with each ``hot`` key salted across several partitions.

    Aggregating ``rows`` by that key needs almost no further shuffling. Once cached, ``rows`` can be
    used in any number of lookups without being reshuffled.
    """

    rows: DataFrame
    on: str
    hot: Mapping[int, int]
    partitions: int

    @classmethod
    def of(
        cls,
        fact_df: DataFrame,
        on: str,
        partitions: int,
        source: DataFrame | None = None,
    ) -> SaltedPartitioning:
        """Partition ``fact_df``, detecting hot keys in 1% of it or of a cheaper key ``source``."""
        sample_df = _sample_facts(fact_df if source is None else source)
        key_hash = F.xxhash64(on)
        (hot_keys,) = _find_hot_keys(
            [sample_df.select(key_hash.alias("key_hash"))], partitions
        )
        if not hot_keys:
            return cls(fact_df.repartition(partitions, on), on, hot_keys, partitions)
        salted_df = fact_df.withColumn(
            "_salt", _deterministic_salt(fact_df, _salt_count(key_hash, hot_keys))
        )
        return cls(
            salted_df.repartition(partitions, on, "_salt"), on, hot_keys, partitions
        )

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Left join ``rows`` to a lookup table whose join keys are unique and of the same type."""
        join_keys = [self.on]
        if self.hot:
            n_salts = _salt_count(F.xxhash64(self.on), self.hot)
            lookup_df = lookup_df.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
            )
            join_keys.append("_salt")
        lookup_df = lookup_df.repartition(self.partitions, *join_keys).hint(
            "shuffle_hash"
        )
        return self.rows.join(lookup_df, join_keys, "left").drop("_salt")


def _salt_count(key_hash: Column, hot_keys: Mapping[int, int]) -> Column:
    """Return the number of salts for each row's key. Most rows need only one hash set lookup."""
    n_salts = F.when(~key_hash.isin(*hot_keys), 1)
    for count, keys in groupby(
        sorted(hot_keys, key=hot_keys.get, reverse=True), hot_keys.get
    ):
        n_salts = n_salts.when(key_hash.isin(*keys), count)
    return n_salts.otherwise(1)


def _deterministic_salt(df: DataFrame, n_salts: Column) -> Column:
    """Return a salt in ``[0, n_salts)`` that, unlike a random one, is stable across task retries.

    Duplicate rows are spread across salts by their input partition ID.
    """
    atomic_cols = (
        df[field.name] for field in df.schema if isinstance(field.dataType, AtomicType)
    )
    raw_salt = F.pmod(F.hash(F.lit(0), *atomic_cols), n_salts) + F.spark_partition_id()
    return F.when(n_salts > 1, raw_salt % n_salts).otherwise(0)


def lookup_all(fact_df: DataFrame, **lookup_dfs: DataFrame) -> DataFrame:
    """Left join each table with ``lookup``, using its keyword name as the join key."""
    joined_df = fact_df
    for on, lookup_df in lookup_dfs.items():
        joined_df = lookup(joined_df, lookup_df, on, probe=_sample_facts(fact_df))
    return joined_df


def unsalted_lookup(
    fact_df: DataFrame, lookup_df: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Join like ``lookup`` but skip hot key detection, for a lookup table with unique keys.

    Use it when keys are also expected to be infrequent in ``fact_df``. If one turns out to be
    skewed, adaptive query execution splits its partition.
    """
    return fact_df.join(lookup_df.hint(_choose_join_strategy(lookup_df)), on, how)


def _choose_join_strategy(lookup_df: DataFrame) -> str:
    spark = lookup_df.sparkSession
    n_bytes = measure_table_bytes(lookup_df)
    if n_bytes <= get_broadcast_threshold(spark):
        return "broadcast"
    return (
        "shuffle_hash"
        if n_bytes / _get_shuffle_partitions(spark) <= _MAX_HASH_JOIN_BYTES
        else "merge"
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def measure_table_bytes(df: DataFrame) -> int:
    """Return a table's uncompressed size by scanning it, not from the planner's estimate."""
    row_bytes = _value_bytes(F.struct("*"), df.schema)
    return df.agg(F.sum(row_bytes)).collect()[0][0] or 0


def _value_bytes(value: Column, data_type: DataType) -> Column:
    """Return the size in bytes of a variable-width value."""
    if isinstance(data_type, StructType):
        variable_fields = (
            field for field in data_type if not _is_fixed_width(field.dataType)
        )
        fixed_bytes = F.lit(_WORD_BYTES * (len(data_type) + 1)).cast("bigint")
        return sum(
            (
                _value_bytes(value[field.name], field.dataType)
                for field in variable_fields
            ),
            fixed_bytes,
        )
    if isinstance(data_type, ArrayType) and _is_fixed_width(data_type.elementType):
        n_bytes = F.array_size(value).cast("bigint") * _WORD_BYTES
    else:
        n_bytes = F.octet_length(
            value if isinstance(data_type, BinaryType) else value.cast("string")
        )
    return F.coalesce(n_bytes, F.lit(0))


def _is_fixed_width(data_type: DataType) -> bool:
    return isinstance(data_type, (NumericType, BooleanType, DateType, TimestampType))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)i?b?", setting).groups()
    return int(number) << _SIZE_UNITS[unit]


def _sample_facts(fact_df: DataFrame) -> DataFrame:
    return fact_df.sample(_SKEW_SAMPLE_FRACTION, seed=0)


def _find_hot_keys(
    samples: Sequence[DataFrame], partitions: int | None = None
) -> list[dict[int, int]]:
    """Return a mapping from hot key hash to salt count for each join side.

    A key is hot if it has more than half the rows of an average partition, so there are fewer than
    ``2 * partitions`` hot keys regardless of data size.
    """
    partitions = partitions or _get_shuffle_partitions(samples[0].sparkSession)
    top_key_dfs = (
        sample.rollup("key_hash")
        .count()
        .orderBy(F.desc("count"))
        .limit(2 * partitions + 1)
        for sample in samples
    )
    tagged_dfs = (
        df.withColumn("side", F.lit(side)) for side, df in enumerate(top_key_dfs)
    )
    key_counts = reduce(DataFrame.union, tagged_dfs).collect()
    thresholds = {
        side: count / (2 * partitions) for key, count, side in key_counts if key is None
    }
    hot_keys: list[dict[int, int]] = [{} for _ in samples]
    for key, count, side in key_counts:
        if key is not None and count > (threshold := max(thresholds[side], 1)):
            hot_keys[side][key] = math.ceil(count / threshold)
    return hot_keys
