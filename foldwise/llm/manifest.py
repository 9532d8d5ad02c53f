"""Merkle manifest of a table: a root digest over all rows and a short inclusion proof per row.

Each row is a leaf. The leaves of each *shard*, such as a language, form a tree ordered by id, and
the shard subroots form a tree ordered by shard name. Each tree level is a DataFrame of digests.
Nodes read their siblings from lag and lead columns at fixed offsets, masked by the node's position
and the size of its sibling group. The first child in each group computes the parent hash.

Window partitions cover a few sibling groups rather than a whole shard, so shards can be arbitrarily
skewed and their number is unbounded. Texts are scanned once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.operators.joins import lookup_all
from foldwise.session import create_local_df, materialize_as_parquet
from foldwise.sources.outputs import publish_tables_atomically

_RUNS_PER_WINDOW = 8
_SUMMARY = (
    "fields array<string>, shard_by string, fan_out int, n_lower int, n_upper int"
)


@dataclass(frozen=True)
class ManifestLayout:
    """The columns hashed into each leaf, the shard column, and the maximum children per node."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    shard_by: str = "lang"
    fan_out: int = 8

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("a node needs room for two children")

    def leaf(self) -> Column:
        """Hash the fields, encoding each as ``<bytes>:<value as text>``, or ``-`` if null."""
        values = (F.col(name).cast("string") for name in self.fields)
        length_prefixed = (
            F.concat(F.octet_length(value), F.lit(":"), value) for value in values
        )
        return _sha256_concat(
            *(F.coalesce(field, F.lit("-")) for field in length_prefixed)
        )


def _sha256_concat(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def _integer_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


def fold(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root using only a leaf and the sibling digests in ``proof``."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: _sha256_concat(step["left"], node, step["right"]),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, ordered from leaf to root and left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
    return _sha256_concat(F.array_join(siblings, ""))


def _with_siblings(level: DataFrame, fan_out: int) -> DataFrame:
    """Add the concatenated digests of each node's ``left`` and ``right`` siblings."""
    index = F.col("index")
    position = index % fan_out
    group_size = F.least(F.lit(fan_out), F.col("size") - index + position)
    window = Window.partitionBy(
        "shard", _integer_divide(index, fan_out * _RUNS_PER_WINDOW)
    ).orderBy(index)
    offsets = range(1, fan_out)
    left = (
        F.when(position >= n, F.lag("digest", n).over(window))
        for n in reversed(offsets)
    )
    right = (
        F.when(position + n < group_size, F.lead("digest", n).over(window))
        for n in offsets
    )
    return level.withColumns(
        {"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)}
    )


def _index_within_shards(
    nodes: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the nodes with their per-shard ``index`` and shard ``size``, and the largest size.

    Nodes are range-partitioned evenly and numbered within each partition. At most two shards per
    partition extend into other partitions, and only their offsets are broadcast.
    """
    partitioned = nodes.repartitionByRange("shard", *order_by)
    partitioned = materialize_as_parquet(
        partitioned.withColumn("range", F.spark_partition_id())
    )
    keys = ["range", "shard"]
    shard_window = Window.partitionBy("shard")
    segment_window = Window.partitionBy(*keys)
    offset = F.sum("count").over(shard_window.orderBy("range")) - F.col("count")
    segments = partitioned.groupBy(*keys).count()
    segments = materialize_as_parquet(
        segments.withColumns(
            {"before": offset, "size": F.sum("count").over(shard_window)}
        )
    )
    max_partition_id, max_shard_size = (
        value or 0 for value in segments.groupBy().max("range", "size").first()
    )
    split_shards = F.broadcast(segments.where(F.col("size") > F.col("count")))
    index = (
        F.coalesce("before", F.lit(0))
        + F.row_number().over(segment_window.orderBy(*order_by))
        - 1
    )
    size = F.coalesce("size", F.count("*").over(segment_window))
    with_offsets = partitioned.repartitionById(max_partition_id + 1, "range").join(
        split_shards, keys, "left"
    )
    return (
        materialize_as_parquet(
            with_offsets.select(
                *nodes.columns, index.alias("index"), size.alias("size")
            )
        ),
        max_shard_size,
    )


def _build_tree_levels(
    nodes: DataFrame, order_by: Sequence[str], fan_out: int
) -> list[DataFrame]:
    """Build one tree per ``shard`` and return the levels, from the input nodes up to the roots.

    The root of a shallower tree is carried unchanged through the remaining levels.
    """
    index = F.col("index")
    size = F.col("size")
    digest = F.col("digest")
    *levels, max_shard_size = _index_within_shards(nodes, order_by)
    while len(levels) < 2 or fan_out ** (len(levels) - 1) < max_shard_size:
        first_children = _with_siblings(levels[-1], fan_out).where(index % fan_out == 0)
        parents = first_children.select(
            "shard",
            _integer_divide(index, fan_out).alias("index"),
            _integer_divide(size + fan_out - 1, fan_out).alias("size"),
            F.when(size > 1, _sha256_concat(digest, F.col("right")))
            .otherwise(digest)
            .alias("digest"),
        )
        levels.append(materialize_as_parquet(parents))
    return levels


def _propagate_proofs(
    levels: Sequence[DataFrame], roots: DataFrame, fan_out: int
) -> DataFrame:
    """Propagate each shard's columns in ``roots`` to the lowest level, extending ``proof`` on the way.

    Each level is joined to its much smaller parent level, so full leaf proofs are never shuffled.
    """
    nodes = roots.withColumn("index", F.lit(0).cast("bigint"))
    extended_proof = F.array_prepend("proof", F.struct("left", "right"))
    parent_index = _integer_divide(F.col("index"), fan_out)
    for level in reversed(levels[:-1]):
        parents = nodes.select(*roots.columns, F.col("index").alias("parent")).hint(
            "merge"
        )
        children = _with_siblings(level, fan_out).withColumn("parent", parent_index)
        nodes = children.join(parents, ["shard", "parent"])
        nodes = nodes.withColumn(
            "proof", F.when(F.col("size") > 1, extended_proof).otherwise(F.col("proof"))
        )
    return nodes.drop("index", "size", "parent", "left", "right")


@dataclass(frozen=True)
class Manifest:
    """Merkle tree levels: ``lower`` from leaves to subroots, ``upper`` from subroots to the root."""

    layout: ManifestLayout
    lower: Sequence[DataFrame]
    upper: Sequence[DataFrame]

    @classmethod
    def build(
        cls, docs: DataFrame, layout: ManifestLayout = ManifestLayout()
    ) -> Manifest:
        """Build a manifest with one leaf per row, including duplicates. Only layout columns are read.

        Null ids and the null shard sort first, shard names sort bytewise, and rows with the same id
        sort by leaf digest. Null and empty fields hash differently. An empty table has no root.
        """
        shard = F.struct(F.col(layout.shard_by).cast("string").alias("name")).alias(
            "shard"
        )
        leaves = materialize_as_parquet(
            docs.select(shard, "doc_id", layout.leaf().alias("digest"))
        )
        lower = _build_tree_levels(leaves, ["doc_id", "digest"], layout.fan_out)
        subroots = lower[-1].select(F.col("shard").alias("below"), "digest")
        upper = _build_tree_levels(
            subroots.withColumn("shard", F.lit("all")), ["below"], layout.fan_out
        )
        return cls(layout, lower, upper)

    def root(self) -> str | None:
        """Return the root digest of the whole table."""
        return self.upper[-1].agg(F.max("digest")).first()[0]

    def subroots(self) -> DataFrame:
        """Return ``shard, subroot``. Compare these across manifests to find the shards that differ."""
        return self.lower[-1].select("shard.name", "digest").toDF("shard", "subroot")

    def proofs(self) -> DataFrame:
        """Return ``shard, doc_id, leaf, subroot, root, proof`` for every leaf.

        Each proof step holds the concatenated digests of the ``left`` and ``right`` siblings.
        """
        return self._proofs(self.lower[0])

    def verify(self, replica: DataFrame) -> DataFrame:
        """Return ``proofs`` with ``folded_root``, recomputed from ``replica``, and a ``verified`` flag.

        Each leaf is matched to an identical row of ``replica``, falling back to the row with the same
        id and the smallest digest. With no match, ``folded_root`` is null and ``verified`` is false.
        """
        replica_digests = self._claims(replica).distinct()
        replica_digests = materialize_as_parquet(
            replica_digests.withColumn("exact", F.struct("id", "digest"))
        )
        fallback_digests = materialize_as_parquet(
            replica_digests.groupBy("id").agg(F.min("digest").alias("closest"))
        )
        leaves = self.lower[0].withColumn("id", F.struct("doc_id"))
        leaves = leaves.withColumn("exact", F.struct("id", "digest"))
        exact_digests = replica_digests.select("exact", F.col("digest").alias("equal"))
        matched = lookup_all(leaves, exact=exact_digests, id=fallback_digests)
        matched_digest = F.coalesce("equal", "closest").alias("claimed")
        proofs = self._proofs(matched.select(*self.lower[0].columns, matched_digest))
        recomputed = proofs.withColumn(
            "folded_root", fold(F.col("claimed"), F.col("proof"))
        )
        is_verified = F.col("folded_root").eqNullSafe(F.col("root"))
        return recomputed.withColumn("verified", is_verified).drop("claimed")

    def unlisted(self, replica: DataFrame) -> DataFrame:
        """Return ``doc_id, leaf`` for ``replica`` rows that are new, modified or extra duplicates."""
        replica_digests = self._claims(replica).select("id.doc_id", "digest")
        return replica_digests.exceptAll(self.lower[0].select("doc_id", "digest")).toDF(
            "doc_id", "leaf"
        )

    def save(self, path: str) -> None:
        """Write the manifest to an unused directory."""
        summary = [(*astuple(self.layout), len(self.lower), len(self.upper))]
        tables = {
            f"level-{n}": level for n, level in enumerate([*self.lower, *self.upper])
        }
        tables["summary"] = create_local_df(
            self.lower[0].sparkSession, summary, _SUMMARY
        )
        publish_tables_atomically(tables, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        """Read a manifest written by ``save``."""
        *layout_args, n_lower, n_upper = spark.read.parquet(f"{path}/summary").first()
        levels = [
            spark.read.parquet(f"{path}/level-{n}") for n in range(n_lower + n_upper)
        ]
        return cls(ManifestLayout(*layout_args), levels[:n_lower], levels[n_lower:])

    def _claims(self, replica: DataFrame) -> DataFrame:
        return replica.select(
            F.struct("doc_id").alias("id"), self.layout.leaf().alias("digest")
        )

    def _proofs(self, leaves: DataFrame) -> DataFrame:
        empty_proof = (
            F.array().cast("array<struct<left: string, right: string>>").alias("proof")
        )
        root = self.upper[-1].select(
            "shard", F.col("digest").alias("root"), empty_proof
        )
        shard_proofs = _propagate_proofs(self.upper, root, self.layout.fan_out)
        shard_proofs = shard_proofs.select("below", "digest", "root", "proof")
        shard_proofs = shard_proofs.toDF("shard", "subroot", "root", "proof")
        leaf_proofs = _propagate_proofs(
            [leaves, *self.lower[1:]], shard_proofs, self.layout.fan_out
        )
        return leaf_proofs.withColumn("shard", F.col("shard.name")).withColumnRenamed(
            "digest", "leaf"
        )
