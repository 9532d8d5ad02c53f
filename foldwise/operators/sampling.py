"""Exact, deterministic train/test splits, cross-validation folds and bootstrap resamples.

Rows are ordered by the hash of their key. Stratified sampling avoids a sort: it finds the cutoff
hash at which each stratum reaches its target count, then compares every row against that cutoff.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.functions.hashing import poisson_count, shuffle_key, uniform_bits
from foldwise.functions.numeric import is_finite
from foldwise.operators.batches import joined_batches
from foldwise.operators.joins import unsalted_lookup
from foldwise.operators.quantiles import exact_quantiles, quantiles_from_counts
from foldwise.operators.ranking import with_positions
from foldwise.session import collect_bounded, materialize

_LAST_TICKET = 16**32 - 1
# Up to this many distinct target values (e.g. star ratings), quartiles need no extra scan.
_FEW_VALUES = 1000
# The first scan keeps hashes within this fraction of the hash space from the expected cutoff. That
# is enough for a stratum of 100,000 rows or more; a smaller one may need a second scan.
_NEAR = 0.004
_TRIMMED_BYTES = 32 << 20
_SUSPECTS_AT_ONCE = 50_000


def stratified_split(
    rows: DataFrame, label: str, share: float, salt: str, keys: Sequence[str]
) -> DataFrame:
    """Add ``drawn``, true for the ``ceil(share * n)`` rows of each class with the lowest hashes.

    Rows are hashed on the first of ``keys``. The remaining keys break ties, and the last must be
    unique. ``label`` must be low-cardinality and non-null. Use a different salt when splitting the
    output of an earlier split.
    """
    hash_counts = _HashCounts.take(rows, label, share, salt, keys)
    return rows.withColumn("drawn", hash_counts.drawn(F.col(label)))


def quantile_split_columns(
    rows: DataFrame, target: str, share: float, salt: str, keys: Sequence[str]
) -> dict[str, Column]:
    """Return the ``stratum`` and ``drawn`` columns for a ``stratified_split`` on quartile bins.

    The bins are right-closed intervals between the distinct values among the minimum, quartiles
    and maximum of the finite ``target``. They are 1-based, and the first includes the minimum.
    """
    hash_counts = _HashCounts.take(rows, target, share, salt, keys)
    value_counts_df = hash_counts.counts.groupBy(target).sum("_rows")
    counts = value_counts_df.orderBy(target).limit(_FEW_VALUES + 1).collect()
    if len(counts) <= _FEW_VALUES:
        breaks = (
            quantiles_from_counts(counts, (0, 0.25, 0.5, 0.75, 1)) if counts else []
        )
    else:
        stats = exact_quantiles(rows, is_finite(F.col(target)), target)[True]
        breaks = [stats.minimum, *stats.quantiles, stats.maximum]
    above_edge = (
        (F.col(target) > edge).cast("int") for edge in sorted(set(breaks))[1:-1]
    )
    stratum = sum(above_edge, F.lit(1))
    return {"stratum": stratum, "drawn": hash_counts.drawn(stratum)}


def split_by_quantile(
    rows: DataFrame, target: str, share: float, salt: str, keys: Sequence[str]
) -> DataFrame:
    """Add the ``stratum`` and ``drawn`` columns from ``quantile_split_columns``."""
    return rows.withColumns(quantile_split_columns(rows, target, share, salt, keys))


@dataclass(frozen=True)
class HoldoutSplit:
    """A train/holdout split, with the holdout rows flagged by ``drawn``.

    ``cold`` holds the cold-start rows: holdout rows with a key that appears in no training row.
    ``row_key`` names the column that uniquely identifies a row.
    """

    rows: DataFrame
    cold: DataFrame
    row_key: str

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], row_key: str) -> HoldoutSplit:
        """Find the cold-start rows for any of ``keys`` in one scan. Keys must share a data type.

        For each key value, the training marker ranks first if there is one; otherwise all holdout
        rows tie for first. Only distinct candidates are sorted, so hot keys cause almost no skew.
        """
        candidates_df = (
            _find_cold_start_candidates(rows, keys)
            .repartition("_key", "_kind")
            .distinct()
        )
        rank = F.rank().over(
            Window.partitionBy("_key", "_kind").orderBy(F.isnotnull("_row"))
        )
        cold_df = candidates_df.withColumn("_rank", rank).where(
            (F.col("_rank") == 1) & F.isnotnull("_row")
        )
        return cls(rows, materialize(cold_df.select("_row.*").distinct()), row_key)

    def without_cold(self, rows: DataFrame) -> DataFrame:
        """Remove the cold-start rows from ``rows`` with an anti join."""
        return unsalted_lookup(
            rows, self.cold.select(self.row_key), self.row_key, "left_anti"
        )

    def drop_cold_rows(self) -> tuple[DataFrame, DataFrame]:
        """Return the training and holdout sets, with cold-start rows excluded from both."""
        is_holdout = F.col("drawn")
        train_df, holdout_df = (
            self.rows.where(cond).drop("drawn") for cond in (~is_holdout, is_holdout)
        )
        return train_df, self.without_cold(holdout_df).select(train_df.columns)

    def return_cold_rows(self) -> tuple[DataFrame, DataFrame]:
        """Return the training and holdout sets, with cold-start rows moved to the training set."""
        train_df, holdout_df = self.drop_cold_rows()
        return train_df.unionByName(self.cold), holdout_df


def _find_cold_start_candidates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``_kind, _key, _row`` for holdout rows whose key is in no training row of their batch.

    Training rows are reduced to one marker per distinct key in the batch, with a null ``_row``.
    """
    schema = (
        StructType().add("_kind", "integer").add("_key", rows.schema[keys[0]].dataType)
    )
    schema = schema.add("_row", rows.drop("drawn").schema).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in joined_batches(batches, _TRIMMED_BYTES):
            holdout = batch.drop_columns("drawn").filter(batch["drawn"])
            for key_index, key in enumerate(keys):
                train_keys = pc.unique(
                    batch[key].filter(pc.invert(batch["drawn"]))
                ).sort()
                unseen = holdout.filter(pc.invert(pc.is_in(holdout[key], train_keys)))
                markers = train_keys, pa.nulls(
                    len(train_keys), arrow_schema.field("_row").type
                )
                for key_values, row_structs in (
                    markers,
                    (unseen[key], unseen.to_struct_array()),
                ):
                    table = pa.table(
                        [
                            pa.repeat(key_index, len(key_values)),
                            key_values,
                            row_structs,
                        ],
                        arrow_schema.names,
                    )
                    yield from table.cast(arrow_schema).to_batches(_SUSPECTS_AT_ONCE)

    return rows.mapInArrow(filter_batches, schema)


def assign_folds(
    rows: DataFrame,
    n_folds: int,
    key: str,
    strata: str | None = None,
    salt: str = "fold",
) -> DataFrame:
    """Add a 0-based ``fold``, assigned round-robin in hash order within each stratum."""
    numbered_df = with_positions(
        rows.withColumn("fold", shuffle_key(key, salt)), ["fold"], "fold", strata
    )
    return numbered_df.withColumn("fold", (F.col("fold") % n_folds).cast("int"))


def bootstrap_weights(
    rows: DataFrame, resamples: int, key: str, salt: str = "bootstrap"
) -> DataFrame:
    """Add ``weights``, the number of times the row appears in each resample (0 if out-of-bag).

    The weights are independent Poisson(1) counts, so each row can be processed on its own.
    """
    resample_ids = F.sequence(F.lit(1), F.lit(resamples))
    bits = F.transform(
        resample_ids,
        lambda resample_id: uniform_bits(F.lit(salt), resample_id, F.col(key)),
    )
    return rows.withColumn("weights", F.transform(bits, poisson_count))


@dataclass(frozen=True)
class _HashRange:
    """A hash range from ``low`` to ``high`` with ``size`` rows, of which ``wanted`` are sampled."""

    low: int
    high: int
    size: int
    wanted: int

    def edges(self) -> list[str]:
        """Return the hex bounds ``[low, band_low, band_high, high]``.

        The inner band is where the cutoff is expected if the hashes are uniformly distributed.
        """
        margin = 3 * math.isqrt(self.size) + 16
        width = self.high - self.low
        band_low = self.low + width * max(self.wanted - margin, 0) // self.size
        band_high = self.low + width * min(self.wanted + margin, self.size) // self.size
        return [f"{edge:032x}" for edge in (self.low, band_low, band_high, self.high)]


@dataclass(frozen=True)
class _HashCounts:
    """Row ``counts`` for each value of a column, computed in one scan.

    Hashes inside the ``near`` range are counted individually, the rest only as below or above it.
    """

    rows: DataFrame
    counts: DataFrame
    near: tuple[int, int]
    share: Fraction
    salt: str
    keys: Sequence[str]

    @classmethod
    def take(
        cls, rows: DataFrame, column: str, share: float, salt: str, keys: Sequence[str]
    ) -> _HashCounts:
        """Compute the counts needed to sample the fraction ``share`` of ``rows``."""
        if not 0 < share <= 1:
            raise ValueError("share must be above 0 and at most 1")
        edges = max(share - _NEAR, 0), min(share + _NEAR, 1)
        low, high = (int(Fraction(edge) * _LAST_TICKET) for edge in edges)
        row_hash = F.col("_ticket")
        side = (
            F.when(row_hash < f"{low:032x}", -1)
            .when(row_hash > f"{high:032x}", 1)
            .otherwise(0)
        )
        counts_df = (
            rows.select(column, shuffle_key(keys[0], salt).alias("_ticket"))
            .groupBy(
                column,
                side.alias("_side"),
                F.when(side == 0, row_hash).alias("_ticket"),
            )
            .agg(F.count("*").alias("_rows"))
        )
        return cls(
            rows, materialize(counts_df), (low, high), Fraction(str(share)), salt, keys
        )

    def drawn(self, stratum: Column) -> Column:
        """Return a boolean column flagging sampled rows.

        ``stratum`` must be an expression over the counted column.
        """
        counts_df = self.counts.withColumn("_stratum", stratum)
        side_totals = collect_bounded(
            counts_df.groupBy("_stratum", "_side").sum("_rows"), "strata"
        )
        side_counts, sizes = Counter(), Counter()
        for name, side, count in side_totals:
            side_counts[name, side] = count
            sizes[name] += count
        if None in sizes:
            raise ValueError("a stratum must not be null")
        if not sizes:
            return F.lit(False)

        quotas = {name: math.ceil(self.share * size) for name, size in sizes.items()}
        spans = {
            s: _HashRange(*self.near, side_counts[s, 0], quotas[s] - side_counts[s, -1])
            for s in sizes
        }
        if all(0 < span.wanted <= span.size for span in spans.values()):
            near_cutoff_df = counts_df.where(F.col("_side") == 0)
            return self._up_to_quota(
                self.rows, stratum, spans, self.keys, near_cutoff_df
            )
        spans = {
            name: _HashRange(0, _LAST_TICKET, sizes[name], quotas[name])
            for name in sizes
        }
        return self._up_to_quota(self.rows, stratum, spans, self.keys)

    def _up_to_quota(
        self,
        rows: DataFrame,
        stratum: Column,
        spans: dict,
        keys: Sequence[str],
        hashes_df: DataFrame | None = None,
    ) -> Column:
        row_hash = shuffle_key(keys[0], self.salt)
        if hashes_df is None:
            hashes_df = rows.select(stratum, row_hash, F.lit(1)).toDF(
                "_stratum", "_ticket", "_rows"
            )
        cutoffs = _find_cutoff_hashes(hashes_df, spans)
        cutoff = _lookup_by_stratum(
            stratum, {name: f"{span.low:032x}" for name, span in cutoffs.items()}
        )
        if all(span.wanted == span.size for span in cutoffs.values()):
            return row_hash <= cutoff
        if len(keys) == 1:
            raise ValueError(
                f"{keys[0]} is not unique, so the quota cannot be met exactly"
            )
        tie_spans = {
            s: _HashRange(0, _LAST_TICKET, span.size, span.wanted)
            for s, span in cutoffs.items()
        }
        wins_tiebreak = self._up_to_quota(
            rows.where(row_hash == cutoff), stratum, tie_spans, keys[1:]
        )
        return (row_hash <= cutoff) & ((row_hash < cutoff) | wins_tiebreak)


def _find_cutoff_hashes(
    hashes_df: DataFrame, spans: dict
) -> dict[Hashable, _HashRange]:
    """Narrow each stratum's hash range to the single hash at which its quota is reached.

    Hashes are counted individually only inside the expected band, which holds about
    ``6 * sqrt(n)`` rows, and bucketed by prefix outside it. One scan is therefore enough, unless
    heavily duplicated keys push the cutoff out of the band; then the scan repeats within one prefix.
    """
    resolved, prefix_len = {}, 0
    stratum = F.col("_stratum")
    row_hash = F.col("_ticket")
    while spans:
        prefix_len += 2
        edges = _lookup_by_stratum(
            stratum, {name: span.edges() for name, span in spans.items()}
        )
        quota = _lookup_by_stratum(
            stratum, {name: span.wanted for name, span in spans.items()}
        )
        candidates_df = (
            hashes_df.where(row_hash.between(edges[0], edges[3]))
            if prefix_len > 2
            else hashes_df
        )
        bucket = F.when(row_hash.between(edges[1], edges[2]), row_hash).otherwise(
            row_hash.substr(1, prefix_len)
        )
        side = F.when(row_hash < edges[1], -1).when(row_hash > edges[2], 1).otherwise(0)
        window = Window.partitionBy(stratum).orderBy("_side", "_cell")
        cutoff_buckets_df = (
            candidates_df.groupBy(stratum, side.alias("_side"), bucket.alias("_cell"))
            .agg(F.sum("_rows").alias("count"))
            .withColumn("_left", quota - (F.sum("count").over(window) - F.col("count")))
            .where(F.col("_left").between(1, F.col("count")))
        )
        narrowed = {
            name: _narrow_span(spans[name], *fields)
            for name, *fields in cutoff_buckets_df.collect()
        }
        resolved.update(
            {name: span for name, span in narrowed.items() if span.low == span.high}
        )
        spans = {name: span for name, span in narrowed.items() if name not in resolved}
    return resolved


def _narrow_span(
    span: _HashRange, side: int, prefix: str, size: int, quota: int
) -> _HashRange:
    """Return the subrange of ``span`` that starts with ``prefix`` and is on ``side`` of its band."""
    low, band_low, band_high, high = (int(edge, 16) for edge in span.edges())
    low, high = {
        -1: (low, band_low - 1),
        0: (band_low, band_high),
        1: (band_high + 1, high),
    }[side]
    prefix_low = int(prefix.ljust(32, "0"), 16)
    prefix_high = int(prefix.ljust(32, "f"), 16)
    return _HashRange(max(low, prefix_low), min(high, prefix_high), size, quota)


def _lookup_by_stratum(stratum: Column, values: Mapping) -> Column:
    pairs = [F.lit(item) for pair in values.items() for item in pair]
    return F.try_element_at(F.create_map(*pairs), stratum)
