"""Cluster near-duplicate documents using LSH banding of DartMinHash signatures.

Two texts are connected by an edge if they share an LSH band and the exact weighted Jaccard
similarity of their shingles meets the threshold. Duplicate classes are the connected components.
Buckets can be arbitrarily skewed, so the pairs in a bucket are never fully enumerated:

1. Collapse exact duplicates into one node.
2. Compare each node with the most central node of each of its buckets. This takes linear time and
   resolves every bucket whose nodes end up in a single component.
3. Prune the unresolved buckets. A node can only gain an edge if enough of its shingles occur outside
   its component, which rules out texts that only share boilerplate. Shingles private to either text
   lower a pair's similarity, so one of the two must be *plain* (``is_plain``): it has few enough
   private shingles to match another text like itself. Private shingles also bound the length of a
   match, so a node is dropped from any bucket that has no text of a compatible length.
4. Compare the remaining nodes in bounded-size tiles, each emitting only a spanning forest. Pairs are
   skipped if both nodes are in the bucket's largest component or if neither is plain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.components import connected_components, find_local_components
from foldwise.llm.darts import WeightedSets, compute_band_keys, compute_signatures
from foldwise.llm.documents import id_sort_key, join_findings, row_key, sanitized_text
from foldwise.llm.words import split_batches, make_text_udf
from foldwise.operators.batches import as_vectors, runs
from foldwise.operators.joins import lookup, unsalted_lookup
from foldwise.session import materialize, materialize_as_parquet, tidy

_ROUNDING = 1e-9
# Approximate upper bound on the texts per tile block, regardless of how short they are.
_BLOCK_TEXTS = 1024
_UNITS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_rows) ** bands``:
    by default 1 in 20,000 at 0.8, and 1 in 5 billion at 0.9. ``block_bytes`` only affects performance.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_rows: int = 5
    block_bytes: int = 1 << 20

    def links(self, overlap: np.ndarray, weight_sum: np.ndarray) -> np.ndarray:
        """Check whether pairs with the given overlap and total weight meet the Jaccard threshold."""
        return overlap >= self.threshold * (weight_sum - overlap) - _ROUNDING


def _lsh_bands(likeness: SimilarityConfig) -> Column:
    def hash_bands(texts: pa.Array) -> pa.Array:
        shingle_sets = WeightedSets.of_shingles(texts, likeness.shingle_words)
        signatures = compute_signatures(
            shingle_sets, likeness.bands * likeness.band_rows
        )
        return as_vectors(compute_band_keys(signatures, likeness.bands))

    return make_text_udf(hash_bands, "array<bigint>")(sanitized_text())


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``band, node, centrality`` for shared bands. Centrality sums a node's bucket sizes."""
    node_bands = nodes.select("node", F.explode("bands").alias("band"))
    buckets = materialize_as_parquet(
        node_bands.groupBy("band").count().where(F.col("count") > 1)
    )
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    return materialize_as_parquet(
        lookup(node_bands, buckets, "band", "inner").select("band", "node", centrality)
    )


def _build_star_edges(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return verified edges ``a, b`` between nodes and the most central nodes of their buckets."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            all_texts = pa.concat_arrays([batch["text_a"], batch["text_b"]])
            text_indices, units = WeightedSets.of_shingles(
                all_texts, likeness.shingle_words
            ).units()
            units_by_text = np.split(units, np.flatnonzero(np.diff(text_indices)) + 1)
            pairs = list(zip(units_by_text, units_by_text[batch.num_rows :]))
            overlap = np.array(
                [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs]
            )
            weight_sum = np.array([len(a) + len(b) for a, b in pairs])
            yield batch.select(["a", "b"]).filter(likeness.links(overlap, weight_sum))

    centres = members.groupBy("band").agg(
        F.max(F.struct("centrality", "node")).node.alias("b")
    )
    pairs = lookup(members, materialize_as_parquet(centres), "band", "inner").select(
        F.col("node").alias("a"), "b"
    )
    pairs = materialize_as_parquet(pairs.where(F.col("a") != F.col("b")).distinct())
    text_pairs = unsalted_lookup(pairs, texts.toDF("a", "text_a"), "a")
    text_pairs = lookup(text_pairs, texts.toDF("b", "text_b"), "b", probe=pairs)
    return text_pairs.mapInArrow(verify_pairs, "a bigint, b bigint")


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple components. Two-node buckets were already compared."""
    is_unresolved = (F.min("component") != F.max("component")) & (F.count("*") > 2)
    unresolved = (
        members.groupBy("band").agg(is_unresolved.alias("is_mixed")).where("is_mixed")
    )
    return materialize_as_parquet(
        lookup(
            members, materialize_as_parquet(unresolved.select("band")), "band", "inner"
        )
    )


def _find_linkable_texts(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Find texts that share enough shingles with other components to possibly gain an edge.

    Returns ``node, bytes, weight, room, is_plain``. ``room`` is the maximum weight of a matching
    text, assuming it contains all of the shared shingles.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            text_indices, units = WeightedSets.of_shingles(
                batch["text"], likeness.shingle_words
            ).units()
            yield batch.drop_columns("text").take(text_indices).append_column(
                "unit", pa.array(units)
            )

    sized_texts = texts.select(
        "node", "component", F.octet_length("text").alias("bytes"), "text"
    )
    units = sized_texts.mapInArrow(
        explode_shingles, "node bigint, component bigint, bytes int, unit bigint"
    )
    unit_flags = units.groupBy("unit").agg(
        (F.min("component") != F.max("component")).alias("shared")
    )
    units_by_node = lookup(
        units, materialize_as_parquet(unit_flags.where("shared")), "unit"
    ).groupBy("node", "bytes")
    unit_counts = units_by_node.agg(
        F.count("shared").alias("shared"), F.count("*").alias("weight")
    )
    shared = F.col("shared")
    weight = F.col("weight")
    min_similarity = likeness.threshold - _ROUNDING
    max_match_weight = (
        shared / max(min_similarity, _ROUNDING) - (weight - shared)
    ).alias("room")
    candidates = unit_counts.where(shared >= min_similarity * weight)
    return candidates.select(
        "node",
        "bytes",
        "weight",
        max_match_weight,
        (max_match_weight >= weight).alias("is_plain"),
    )


def _filter_by_weight_bounds(members: DataFrame) -> DataFrame:
    """Keep members with ``room >= min(weight)`` and ``weight <= max(room)`` within their bucket."""
    bounds = members.groupBy("band").agg(
        F.min("weight").alias("lightest"),
        F.max("room").alias("roomiest"),
        F.count("*").alias("n"),
    )
    with_bounds = lookup(
        members,
        materialize_as_parquet(bounds.where("n > 1").drop("n")),
        "band",
        "inner",
    )
    return materialize_as_parquet(
        with_bounds.where("room >= lightest AND weight <= roomiest").select(
            *members.columns
        )
    )


def _tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Return ``tile, node`` so that every pair in a bucket that could merge components shares a tile.

    A tile is a pair of blocks. Four node categories are hash-partitioned into separate blocks:
    non-plain then plain nodes outside the largest component, then plain and non-plain nodes inside
    it. With this ordering, each category is compared against a contiguous range of blocks.
    """
    load = F.greatest("bytes", F.lit(block_bytes // _BLOCK_TEXTS), F.lit(1))
    is_plain = F.col("is_plain")
    component_stats = members.groupBy("band", "component").agg(
        F.sum(load).alias("load"),
        F.sum(load * is_plain.cast("int")).alias("plain"),
        F.bit_xor(F.xxhash64("node")).alias("roster"),
    )
    largest = F.max(F.struct("load", "component", "plain"))
    outside_load = F.sum("load") - largest["load"]
    outside_plain_load = F.sum("plain") - largest["plain"]
    category_loads = (
        outside_load - outside_plain_load,
        outside_plain_load,
        largest["plain"],
        largest["load"] - largest["plain"],
    )
    block_offsets = accumulate(
        (F.ceil(category_load / block_bytes) for category_load in category_loads),
        initial=F.lit(0),
    )
    buckets = component_stats.groupBy("band").agg(
        F.bit_xor("roster").alias("roster"),
        largest.component.alias("main"),
        F.array(*block_offsets).alias("starts"),
        ((outside_load > 0) & (F.sum("plain") > 0)).alias("is_open"),
    )
    # Deduplicate buckets with identical members to avoid repeating the same comparisons.
    buckets = buckets.where("is_open").dropDuplicates(["roster"])
    with_offsets = lookup(members, materialize_as_parquet(buckets), "band", "inner")

    in_largest = F.col("component") == F.col("main")
    starts = F.col("starts")
    category = F.when(in_largest, 3 - is_plain.cast("int")).otherwise(
        is_plain.cast("int")
    )
    block = starts[category] + F.pmod(
        F.xxhash64("band", "node"), starts[category + 1] - starts[category]
    )
    partner_start = starts[F.lit([1, 0, 0, 1])[category]]
    partner_end = starts[F.lit([3, 4, 2, 2])[category]]
    partner_blocks = F.when(
        partner_start < partner_end, F.sequence(partner_start, partner_end - 1)
    )
    block_pairs = with_offsets.withColumn("partner", F.explode(partner_blocks))
    tile = F.xxhash64("band", F.least(block, "partner"), F.greatest(block, "partner"))
    return block_pairs.where(block != F.col("partner")).select(
        tile.alias("tile"), "node"
    )


def _tile_links(tiles: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return edges ``a, b`` forming a spanning forest of the components connected within each tile."""

    def compare_texts(tile: pa.Table) -> pa.Table:
        shingle_sets = WeightedSets.of_shingles(
            tile["text"].combine_chunks(), likeness.shingle_words
        )
        text_indices, units = shingle_sets.units()
        _, units, doc_freq = np.unique(units, return_inverse=True, return_counts=True)
        is_shared = doc_freq[units] > 1
        text_indices = text_indices[is_shared]
        columns = np.cumsum(doc_freq > 1)[units[is_shared]] - 1
        overlap = np.zeros((shingle_sets.count, shingle_sets.count), np.int32)
        for _, entries in runs(columns // _UNITS_PER_PRODUCT):
            incidence = np.zeros((shingle_sets.count, _UNITS_PER_PRODUCT), np.float32)
            incidence[text_indices[entries], columns[entries] % _UNITS_PER_PRODUCT] = 1
            overlap += (incidence @ incidence.T).astype(np.int32)
        totals = shingle_sets.totals
        components = tile["component"].to_numpy()
        is_similar = likeness.links(overlap, totals[:, None] + totals)
        a, b = np.nonzero(is_similar & (components[:, None] < components))
        return pa.table(
            list(find_local_components(components[a], components[b])), ["a", "b"]
        )

    return tiles.groupBy("tile").applyInArrow(compare_texts, "a bigint, b bigint")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = unsalted_lookup(rows, components, "node")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _cluster_nodes(
    docs: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``node, component`` for each distinct text with at least one edge."""
    members = _get_bucket_members(nodes)
    candidates = materialize_as_parquet(
        nodes.select("row", "node").join(members, "node", "left_semi")
    )
    texts = join_findings(
        docs.select("doc_id", "text"), candidates, "inner"
    ).dropDuplicates(["row"])
    texts = texts.select("node", "doc.text").select("node", sanitized_text())
    texts = materialize(texts, drop_shuffle_files=True)
    components = connected_components(_build_star_edges(members, texts, likeness))

    members = _filter_unresolved_buckets(
        materialize_as_parquet(_with_component(members.drop("centrality"), components))
    )
    if members.isEmpty():
        return components
    texts = materialize(
        texts.join(members.select("node", "component").distinct(), "node")
    )
    members = _filter_by_weight_bounds(
        materialize_as_parquet(
            members.join(_find_linkable_texts(texts, likeness), "node")
        )
    )
    if members.isEmpty():
        return components
    tiles = unsalted_lookup(
        _tiles(members, likeness.block_bytes), texts, "node", "inner"
    )
    return connected_components(
        components.toDF("a", "b").union(_tile_links(tiles, likeness))
    )


@tidy
def duplicate_classes(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``row, doc_id, class_id, class_size, is_first`` for every row of ``docs``.

    The first document in a class has the smallest id (nulls last), which becomes the ``class_id``.
    Texts with the same id are ordered by hash, and rows with the same id and text share the same
    ``is_first`` value. Words are lowercased, and each character of a script written without spaces
    counts as a word. Texts shorter than a shingle match only if all their words do, so null texts
    and texts with no words form one class. Other columns are not read, and empty input produces
    empty output.
    """
    digest = F.unhex(F.sha2(sanitized_text(), 256)).alias("digest")
    hashed_docs = materialize(
        docs.select(row_key(), digest, _lsh_bands(likeness).alias("bands"))
    )
    earliest_row = F.min(id_sort_key(F.col("row.doc_id"), F.col("row")))["row"]
    nodes = hashed_docs.groupBy("digest").agg(
        earliest_row.alias("row"),
        F.count("*").alias("copies"),
        F.first("bands").alias("bands"),
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    clustered_nodes = materialize_as_parquet(
        _with_component(nodes.drop("bands"), _cluster_nodes(docs, nodes, likeness))
    )
    classes = clustered_nodes.groupBy("component").agg(
        earliest_row.alias("first"), F.sum("copies").alias("class_size")
    )
    classes = materialize_as_parquet(classes.where(F.col("class_size") > 1))
    class_by_digest = lookup(clustered_nodes, classes, "component", "inner")
    class_by_digest = materialize_as_parquet(
        class_by_digest.select("digest", "first", "class_size")
    )
    representative = F.coalesce("first", "row")
    classified = lookup(hashed_docs.drop("bands"), class_by_digest, "digest").select(
        "row",
        "row.doc_id",
        representative.doc_id.alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (representative == F.col("row")).alias("is_first"),
    )
    return materialize_as_parquet(classified)


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Keep only the first row of each of the ``duplicate_classes``, unchanged.

    Ties between rows with the same id and text go to the row whose JSON representation sorts first.

    ``earlier`` holds the pre-edit ``doc_id, text`` of edited documents, whose ids must be unique.
    Both versions are clustered, and the document is dropped if either falls in another document's
    class. This way, a near duplicate is still detected after its shared lines have been removed.
    """
    texts = docs.select("doc_id", "text")
    versions = (
        texts if earlier is None else texts.union(earlier.select("doc_id", "text"))
    )
    classes = duplicate_classes(versions, likeness).where(F.col("class_size") > 1)
    duplicates = classes.where(~F.col("is_first"))
    if earlier is not None:
        edited_ids = earlier.select("doc_id").distinct()
        edited_duplicates = duplicates.where("class_id != doc_id").join(
            edited_ids, "doc_id", "left_semi"
        )
        current_rows = docs.select("doc_id", row_key()).join(
            edited_duplicates.hint("merge"), "doc_id", "left_semi"
        )
        duplicates = (
            duplicates.join(edited_ids, "doc_id", "left_anti")
            .select("row")
            .union(current_rows.select("row"))
        )
    duplicates = materialize_as_parquet(duplicates.select("row").distinct())
    deduplicated = join_findings(docs, duplicates, "left_anti")
    if (
        not classes.where("is_first")
        .groupBy("row")
        .count()
        .where(F.col("count") > 1)
        .isEmpty()
    ):
        deduplicated = deduplicated.groupBy("row").agg(
            F.min_by("doc", F.to_json("doc")).alias("doc")
        )
    return deduplicated.select("doc.*")
