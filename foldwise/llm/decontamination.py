"""Detect benchmark contamination in training text with rare n-gram seeds and local alignment.

A seed is a word n-gram of a benchmark item that is unlikely to occur by chance, based on corpus
word frequencies. Passages around seed hits are joined to the item *pieces* that contain those
seeds, and each pair is scored with Smith-Waterman alignment, so copies with substitutions,
insertions or deletions are also detected. Case, punctuation and line breaks are ignored. In scripts
written without spaces, each character is treated as a word.

A piece is a whole item, a segment of a long item, or a span shared by many items, such as a common
prompt. A passage is aligned with a shared piece once, and a membership table maps the result back
to the items.

The corpus is scanned twice and never shuffled: tasks identify candidate seeds with a size-bounded
Bloom filter, and the scan emits only the passages around them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.alignment import MATCH, align_pairs
from foldwise.llm.documents import join_findings, row_key, sanitized_text
from foldwise.llm.leak_seeds import (
    MAX_RARE_ITEMS,
    ContaminationConfig,
    mark_as_whole_text,
    hash_ngrams,
    pieces,
)
from foldwise.llm.screen import build_bloom_filter, probe_bloom_filter
from foldwise.llm.words import (
    TokenizedTexts,
    to_list_array,
    expand_sizes,
    hash_strings,
    sizes_to_offsets,
    split_batches,
    make_text_udf,
)
from foldwise.operators.joins import lookup, lookup_all
from foldwise.session import materialize_as_parquet, tidy

# Seed hits in the same window of this many words are grouped into one passage.
_STRIDE = 256


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.split_any_script(texts).bare()


def _hash_words(texts: pa.Array) -> pa.Array:
    tokens = _tokenize(texts)
    return to_list_array(tokens.hashes(), tokens.offsets)


def _compute_word_surprisal(
    texts: DataFrame, items: DataFrame
) -> tuple[DataFrame, float]:
    """Return the surprisal of item words (``word, bits``) and of a word that occurs only once.

    Both are computed from corpus-wide counts. The scan emits the total word count under a null key.
    """
    vocabulary = items.select(
        F.explode("words").alias("key"), F.lit(1).alias("level")
    ).distinct()
    bloom_filter = build_bloom_filter(materialize_as_parquet(vocabulary))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens = _tokenize(batch["text"])
            hashes = hash_strings(tokens.vocabulary)
            matches, _ = probe_bloom_filter(hashes, bloom_filter.value)
            counts = np.bincount(tokens.codes, minlength=len(hashes))[matches]
            yield pa.record_batch({"word": hashes[matches].view(np.int64), "n": counts})
            yield pa.record_batch(
                {"word": pa.nulls(1, pa.int64()), "n": [len(tokens.codes)]}
            )

    word_counts = texts.select("text").mapInArrow(count_words, "word bigint, n bigint")
    word_counts = materialize_as_parquet(
        word_counts.groupBy("word").agg(F.sum("n").alias("n"))
    )
    total_words = word_counts.where(F.isnull("word")).agg(F.sum("n")).first()[0] or 1
    bits = F.log2(total_words / F.col("n")).alias("bits")
    return word_counts.dropna().select("word", bits), math.log2(total_words)


def _split_items_into_pieces(
    texts: DataFrame, items: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Return ``item, item_words, offset, piece, words, seeds`` for each piece of each item."""
    surprisal, corpus_bits = _compute_word_surprisal(texts, items)

    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, word_stats in zip(batch["item"].to_pylist(), batch["spelled"]):
                _, words, bits, item_counts = (
                    field.to_numpy(False) for field in word_stats.values.flatten()
                )
                item_counts = item_counts[: max(len(words) - rule.seed_words + 1, 0)]
                for start, end, seeds in pieces(
                    words.view("u8"), bits, item_counts, corpus_bits, rule
                ):
                    rows.append(
                        (
                            item,
                            len(words),
                            start,
                            words[start:end],
                            seeds.view(np.int64),
                        )
                    )
            if rows:
                yield pa.record_batch(list(map(list, zip(*rows))), list(column_types))

    ngram_hash = F.xxhash64(
        F.slice("words", F.col("place") + 1, rule.seed_words)
    ).alias("run")
    exploded = items.select(
        "item", "words", F.posexplode("words").alias("place", "word")
    )
    exploded = exploded.select("item", "place", "word", ngram_hash)
    item_counts = materialize_as_parquet(
        exploded.groupBy("run").agg(F.count_distinct("item").alias("holders"))
    )
    word_stats = F.sort_array(
        F.collect_list(F.struct("place", "word", "bits", "holders"))
    )
    by_item = lookup_all(exploded, word=surprisal, run=item_counts).groupBy("item")
    item_stats = by_item.agg(word_stats.alias("spelled"))
    column_types = dict.fromkeys(["item", "item_words", "offset"], "bigint")
    column_types |= dict.fromkeys(["words", "seeds"], "array<bigint>")
    item_pieces = item_stats.mapInArrow(
        split_items, ", ".join(map(" ".join, column_types.items()))
    )
    return materialize_as_parquet(item_pieces.withColumn("piece", F.xxhash64("words")))


def _build_seed_index(item_pieces: DataFrame) -> DataFrame:
    """Return ``gram, piece, n_words``, excluding weak seeds shared by too many pieces."""
    exploded = item_pieces.select(F.explode("seeds"), "piece", F.size("words"))
    seeds = materialize_as_parquet(exploded.toDF("gram", "piece", "n_words").distinct())
    weak_counts = seeds.where(F.col("gram") < 0).groupBy("gram").count()
    return materialize_as_parquet(
        seeds.join(
            weak_counts.where(F.col("count") > MAX_RARE_ITEMS), "gram", "left_anti"
        )
    )


def _find_seed_hits(
    tokens: TokenizedTexts,
    hashes: np.ndarray,
    bloom_filter: np.ndarray,
    shapes: Sequence[tuple],
) -> Iterator[tuple]:
    """Yield the positions, text indices, hashes and levels of Bloom filter hits for each shape."""
    for shape, is_weak, is_whole_text in shapes:
        ngrams = hash_ngrams(hashes, shape, is_weak)
        ngrams = mark_as_whole_text(ngrams) if is_whole_text else ngrams
        positions, levels = probe_bloom_filter(ngrams, bloom_filter)
        text_ids = np.searchsorted(tokens.offsets, positions, "right") - 1
        is_valid = positions + shape[-1] < tokens.offsets[text_ids + 1]
        if is_whole_text:
            is_valid &= tokens.sizes[text_ids] == len(shape)
        yield positions[is_valid], text_ids[is_valid], ngrams[positions[is_valid]].view(
            np.int64
        ), levels[is_valid]


def _extract_candidate_passages(
    texts: DataFrame, seeds: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Extract passages around candidate seed hits, padded by twice the piece length per side."""
    level = F.ceil(F.log2(2 * F.col("n_words"))).cast("int").alias("level")
    bloom_filter = build_bloom_filter(seeds.select(F.col("gram").alias("key"), level))
    short_lengths = (
        seeds.select("n_words")
        .where(F.col("n_words") < rule.seed_words)
        .distinct()
        .collect()
    )
    shapes = [
        (rule.shapes[0], False, False),
        *((shape, True, False) for shape in rule.shapes),
    ]
    shapes += [
        (range(n), False, is_whole_text)
        for (n,) in short_lengths
        for is_whole_text in (False, True)
    ]

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens = _tokenize(batch["text"])
            hashes = tokens.hashes()
            hits = np.hstack(
                list(
                    map(
                        np.stack,
                        _find_seed_hits(tokens, hashes, bloom_filter.value, shapes),
                    )
                )
            )
            positions, text_ids, ngrams, levels = hits = hits[:, np.argsort(hits[0])]
            is_close = np.diff(positions) <= 1 << np.minimum(levels[1:], levels[:-1])
            is_candidate = ngrams >= 0
            is_candidate[1:] |= is_close
            is_candidate[:-1] |= is_close
            positions, text_ids, ngrams, levels = hits[:, is_candidate]
            if not len(positions):
                continue
            local_positions = positions - tokens.offsets[text_ids]
            padding = 1 << levels
            first_hits = np.flatnonzero(
                np.diff(positions - local_positions % _STRIDE, prepend=-1)
            )
            row_ids = text_ids[first_hits]
            starts = np.maximum(
                np.minimum.reduceat(positions - padding, first_hits),
                tokens.offsets[row_ids],
            )
            ends = np.minimum(
                np.maximum.reduceat(positions + padding, first_hits),
                tokens.offsets[row_ids + 1],
            )
            passage_ids, word_offsets = expand_sizes(ends - starts)
            content = hashes[starts[passage_ids] + word_offsets]
            hit_offsets = np.append(first_hits, len(positions))
            yield pa.record_batch(
                {
                    "row": batch["row"].take(row_ids),
                    "start": starts - tokens.offsets[row_ids],
                    "content": to_list_array(content, sizes_to_offsets(ends - starts)),
                    "gram": to_list_array(ngrams.copy(), hit_offsets),
                }
            )

    array_fields = ", ".join(f"{name} array<bigint>" for name in ("content", "gram"))
    schema = (
        f"row struct<doc_id: bigint, text_hash: bigint>, start bigint, {array_fields}"
    )
    passages = texts.mapInArrow(extract_passages, schema).withColumn(
        "passage", F.monotonically_increasing_id()
    )
    return materialize_as_parquet(passages)


def _best_alignment_chain(alignments: Column) -> Column:
    """Return the highest-scoring chain of alignments, which must be sorted by segment offset.

    An alignment that starts inside the current chain and extends past it adds its score in
    proportion to the new words it covers. This is exact for verbatim copies and approximate for
    edited ones.
    """

    def extend_chain(acc: Column, alignment: Column) -> Column:
        chain = acc.chain
        new_words = F.greatest(alignment.end - acc.chain.end, F.lit(0))
        added_score = F.round(
            alignment.score * new_words / (alignment.end - alignment.start)
        ).cast("bigint")
        extended = chain.withField(
            "score", F.greatest(chain.score + added_score, alignment.score)
        )
        extended = extended.withField("end", chain.end + new_words)
        chain = F.when(
            alignment.start.between(chain.start, chain.end), extended
        ).otherwise(alignment)
        return F.struct(chain.alias("chain"), F.greatest(chain, acc.best).alias("best"))

    return F.aggregate(
        alignments,
        F.struct(alignments[0].alias("chain"), alignments[0].alias("best")),
        extend_chain,
    ).best


@dataclass(frozen=True)
class ContaminationSearch:
    """The best ``alignments`` per document and piece, and the piece-to-item mapping ``members``.

    Null texts and texts without words never match, and an empty table on either side yields no
    matches. Null ids are reported as null, and duplicate rows in either table count once. Other
    columns are not read.
    """

    alignments: DataFrame
    members: DataFrame
    rule: ContaminationConfig

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        benchmark: DataFrame,
        rule: ContaminationConfig = ContaminationConfig(),
    ) -> ContaminationSearch:
        """Search ``docs`` for the ``item_id, text`` rows of ``benchmark``.

        An alignment is kept if it meets the leak threshold for its piece's ``leader``: the shortest
        item containing the piece, which has the lowest threshold and the highest similarity.
        """
        texts = docs.select(row_key(), sanitized_text())
        words = make_text_udf(_hash_words, "array<bigint>")(sanitized_text()).alias(
            "words"
        )
        items = benchmark.select("item_id", words).where(F.size("words") > 0)
        items = materialize_as_parquet(items.withColumn("item", F.xxhash64("words")))
        item_pieces = _split_items_into_pieces(
            texts,
            materialize_as_parquet(items.drop("item_id").dropDuplicates(["item"])),
            rule,
        )
        members = materialize_as_parquet(
            item_pieces.drop("words", "seeds").join(
                items.drop("words").distinct(), "item"
            )
        )
        shortest_item = F.max(
            F.struct(-F.col("item_words"), "item_id", "item", "item_words", "offset")
        )
        unique_pieces = members.groupBy("piece").agg(
            shortest_item.alias("leader"), F.count("*").alias("size")
        )
        unique_pieces = materialize_as_parquet(
            unique_pieces.join(item_pieces.select("piece", "words").distinct(), "piece")
        )
        seeds = _build_seed_index(item_pieces)
        passages = _extract_candidate_passages(texts, seeds, rule)

        hits = passages.select(
            "passage", F.explode(F.array_distinct("gram")).alias("gram")
        )
        pairs = lookup(hits, seeds, "gram", "inner").groupBy("passage", "piece")
        pairs = pairs.agg(
            ((F.max("gram") >= 0) | (F.count("*") > 1)).alias("is_believed")
        )
        pairs = lookup(
            materialize_as_parquet(pairs.where("is_believed")),
            unique_pieces,
            "piece",
            "inner",
        )
        align_udf = F.arrow_udf(align_pairs, "score bigint, start bigint, end bigint")
        aligned = pairs.join(passages.drop("gram"), "passage").withColumn(
            "found", align_udf.asNondeterministic()("words", "content")
        )
        alignment, start = F.col("found"), F.col("start")
        doc_alignment = alignment.withField("start", start + alignment.start).withField(
            "end", start + alignment.end
        )
        matches = aligned.where(
            rule.is_leak(alignment.score, F.col("leader.item_words"))
        )
        best_alignments = matches.groupBy("row", "piece", "leader", "size").agg(
            F.max(doc_alignment).alias("found")
        )
        return cls(materialize_as_parquet(best_alignments), members, rule)

    def leaks(self) -> DataFrame:
        """Return the best alignment for each pair of a document and an item leaked into it.

        The columns are ``row``, ``doc_id``, ``item_id``, ``score``, ``similarity`` (1 for an exact
        copy of the whole item), and the alignment's zero-based ``first_word`` and ``n_words``.
        Only words that contain a letter or digit are counted.
        """
        return self._chained(self._credited(self.alignments))

    def summary(self) -> DataFrame:
        """Return ``row, n_items, best`` per contaminated document; ``best`` is its closest match.

        To avoid join fan-out, documents are never joined to all items of a widely shared piece.
        Those items are expanded once per distinct set of shared pieces, regardless of how many
        documents contain that set.
        """
        is_shared = F.col("size") > MAX_RARE_ITEMS
        item_key = F.struct("item_id").alias("id")
        shared_matches = self.alignments.where(is_shared)
        rare_matches = materialize_as_parquet(
            self._credited(self.alignments.where(~is_shared))
        )
        columns = "row", "item_id", "item", "item_words", "offset", "found"
        candidates = rare_matches.select(*columns).union(
            shared_matches.select("*", "leader.*").select(*columns)
        )
        best_match = F.max(
            F.struct("similarity", "score", "item_id", "first_word", "n_words")
        )
        best_per_doc = (
            self._chained(candidates).groupBy("row").agg(best_match.alias("best"))
        )

        score_cap = F.lit(MATCH * max(self.rule.enough_words, self.rule.min_words))
        capped_score = F.struct(F.least("found.score", score_cap).alias("score"))
        piece_match = F.struct("piece", capped_score.alias("found"))
        piece_sets = shared_matches.groupBy("row").agg(
            F.sort_array(F.collect_list(piece_match)).alias("held")
        )
        piece_sets = materialize_as_parquet(
            piece_sets.withColumn("set", F.xxhash64("held"))
        )
        set_items = self._credited(
            piece_sets.dropDuplicates(["set"]).select("set", F.inline("held"))
        )
        set_items = materialize_as_parquet(
            set_items.select("set", F.struct("set", item_key).alias("entry")).distinct()
        )
        shared_counts = lookup(
            piece_sets, materialize_as_parquet(set_items.groupBy("set").count()), "set"
        ).select("row", "count")
        rare_items = rare_matches.join(piece_sets.drop("held"), "row", "left")
        rare_items = rare_items.select(
            "row", F.struct("set", item_key).alias("entry")
        ).distinct()
        counts = (
            lookup(rare_items, set_items, "entry", "left_anti")
            .groupBy("row")
            .count()
            .union(shared_counts)
        )
        return materialize_as_parquet(
            counts.groupBy("row")
            .agg(F.sum("count").alias("n_items"))
            .join(best_per_doc, "row")
        )

    def _credited(self, alignments: DataFrame) -> DataFrame:
        """Join each alignment to the items of its piece whose leak threshold it meets."""
        joined = lookup(alignments, self.members, "piece", "inner")
        return joined.where(
            self.rule.is_leak(F.col("found.score"), F.col("item_words"))
        )

    def _chained(self, item_alignments: DataFrame) -> DataFrame:
        group_keys = "row", "item_id", "item", "item_words"
        best_per_offset = item_alignments.groupBy(*group_keys, "offset").agg(
            F.max("found").alias("found")
        )
        sorted_alignments = F.sort_array(F.collect_list(F.struct("offset", "found")))[
            "found"
        ]
        chains = best_per_offset.groupBy(*group_keys).agg(
            _best_alignment_chain(sorted_alignments).alias("chain")
        )
        chain = F.col("chain")
        max_score = MATCH * F.col("item_words")
        alignment = F.struct(
            F.least(chain.score, max_score).alias("score"),
            F.least(chain.score / max_score, F.lit(1.0)).alias("similarity"),
            chain.start.alias("first_word"),
            (chain.end - chain.start).alias("n_words"),
        )
        best_alignments = chains.groupBy("row", "item_id").agg(
            F.max(alignment).alias("best")
        )
        return best_alignments.select("row", "row.doc_id", "item_id", "best.*")


@tidy
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Run a ``ContaminationSearch`` and return its materialized ``leaks``."""
    return materialize_as_parquet(ContaminationSearch.of(docs, benchmark, rule).leaks())


@tidy
def drop_leaking(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop contaminated documents, leaving all other rows unchanged, including duplicates."""
    contaminated_keys = (
        ContaminationSearch.of(docs, benchmark, rule)
        .alignments.select("row")
        .distinct()
    )
    return join_findings(
        docs, materialize_as_parquet(contaminated_keys), "left_anti"
    ).select("doc.*")
