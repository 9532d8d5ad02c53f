"""Mix data sources to target weights using a low-discrepancy schedule.

Each source's documents are reshuffled every epoch and packed into blocks with a fixed word count.
Slot ``n`` of the mix is assigned to the source whose cumulative weight interval contains the
``n``-th van der Corput point. A source's ``r``-th slot is filled with its ``r``-th block.
As a result, any contiguous range of the mix closely matches the target proportions.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.documents import row_key
from foldwise.llm.words import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    count_words,
    let,
    sizes_to_offsets,
)
from foldwise.operators.ranking import with_running_totals
from foldwise.session import collect_bounded, create_local_df, materialize_as_parquet

MAX_SOURCES = 100_000

Source = str | None


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size.

    Any excess is redistributed, or left unallocated if all sources are capped. Sources without a
    weight get zero.
    """
    if not all(0 <= weight < np.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    targets = dict.fromkeys(sizes, 0.0)
    # Sorting by size-to-weight ratio puts all capped sources before the uncapped ones.
    weighted_sources = sorted(
        filter(weights.get, sizes), key=lambda name: sizes[name] / weights[name]
    )
    remaining_weights = np.cumsum(
        [weights[name] for name in reversed(weighted_sources)]
    )[::-1].tolist()
    for name, remaining_weight in zip(weighted_sources, remaining_weights):
        share = max(total, 0) * weights[name] / remaining_weight
        targets[name] = float(min(share, max_epochs * sizes[name]))
        total -= targets[name]
    return targets


def _count_earlier_points_below(
    points: np.ndarray, limits: np.ndarray | int, n_bits: int
) -> np.ndarray:
    """For each of ``points``, count the earlier van der Corput points that are below its limit.

    Each set bit of a point corresponds to a run of evenly spaced earlier points.
    """
    counts = np.zeros_like(points)
    for bit in range(n_bits):
        offset, stride = points % (1 << bit), 2 << bit
        counts += (points >> bit & 1) * ((limits - offset + stride - 1) // stride)
    return counts


def build_source_schedule(spark: SparkSession, quotas: Sequence[int]) -> DataFrame:
    """Return ``slot, source_no, block``, giving each source its quota of slots, ranked from 0.

    Points are scaled to integers below a power of two, and those beyond the total quota are
    skipped. Ranks are computed in closed form, so no sort or shuffle is needed.
    """
    bounds = sizes_to_offsets(np.array(quotas, np.int64))
    total = int(bounds[-1])
    n_bits = max(total - 1, 0).bit_length()

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = batch["id"].to_numpy()
            reversed_bits = (
                (indices >> bit & 1) << (n_bits - 1 - bit) for bit in range(n_bits)
            )
            points = sum(reversed_bits, np.zeros_like(indices))
            points = points[points < total]
            sources = np.searchsorted(bounds, points, "right") - 1
            limits = total, bounds[sources], bounds[sources + 1]
            slots, n_below_start, n_below_end = (
                _count_earlier_points_below(points, limit, n_bits) for limit in limits
            )
            yield pa.record_batch(
                {
                    "slot": slots,
                    "source_no": sources,
                    "block": n_below_end - n_below_start,
                }
            )

    return spark.range(1 << n_bits).mapInArrow(
        assign_slots, "slot bigint, source_no bigint, block bigint"
    )


@dataclass(frozen=True)
class SizedCorpus:
    """Word counts of a corpus, per row (``serial, row, source, size``) and per source.

    Null is a valid source and comes last in ``source_sizes``, which is sorted by code point. A null
    text has zero words. Rows with null or duplicate ids are all counted, each with a unique
    ``serial``. Other columns are not read. An empty table has no sources and produces an empty mix.
    More than ``MAX_SOURCES`` sources raises an error.
    """

    rows: DataFrame
    source_sizes: dict[Source, int]

    @classmethod
    def measure(cls, docs: DataFrame) -> SizedCorpus:
        """Count the words in every text in a single scan."""
        serial = F.monotonically_increasing_id().alias("serial")
        size = count_words(F.col("text")).alias("size")
        rows = materialize_as_parquet(docs.select(serial, row_key(), "source", size))
        sizes = collect_bounded(
            rows.groupBy("source").sum("size"), "sources", MAX_SOURCES
        )
        return cls(rows, dict(sorted(sizes, key=lambda row: (row[0] is None, row[0]))))

    def mix(
        self, targets: Mapping[Source, float], block_words: int = 2048, seed: int = 0
    ) -> DataFrame:
        """Return the document pieces in the mix. Sort by ``slot, slot_offset`` to get the mix order.

        A piece is ``n_words`` words of row ``serial``, starting at ``first_word``, in a given
        ``epoch``. Each source contributes exactly its rounded target, so its last block may be
        partial. Rows with no words are skipped. The result depends on ``seed`` but not on the
        partitioning or order of the input.
        """
        spark = self.rows.sparkSession
        plan_rows = []
        source_start = 0
        for source_no, (name, size) in enumerate(self.source_sizes.items()):
            target_words = round(targets.get(name, 0)) if size else 0
            epochs = -(-target_words // max(size, 1))
            plan_rows.append((name, source_no, source_start, epochs, target_words))
            source_start += epochs * size
        schema = "name string, source_no bigint, source_start bigint, epochs int, wanted bigint"
        source_plans = F.broadcast(
            create_local_df(spark, plan_rows, schema).where(F.col("epochs") > 0)
        )
        epoch_rows = (
            self.rows.where(F.col("size") > 0)
            .join(source_plans, F.col("source").eqNullSafe(F.col("name")))
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)))
            .drop("name", "epochs")
        )
        order_by = [
            "source_no",
            "epoch",
            F.xxhash64("row", "epoch", F.lit(seed)),
            "row",
            "serial",
        ]
        with_offsets = with_running_totals(epoch_rows, order_by, {"end": F.col("size")})

        doc_start = F.col("end") - F.col("size") - F.col("source_start")
        doc_end = F.least(F.col("end") - F.col("source_start"), "wanted")
        block_starts = F.sequence(
            doc_start - doc_start % block_words, doc_end - 1, F.lit(block_words)
        )
        doc_blocks = with_offsets.where(doc_start < doc_end).withColumn(
            "block_start", F.explode(block_starts)
        )
        piece_start = F.greatest(doc_start, "block_start")
        pieces = doc_blocks.select(
            *("source_no", "block_start", "source", "serial", "row", "epoch"),
            (piece_start - F.col("block_start")).alias("slot_offset"),
            (piece_start - doc_start).alias("first_word"),
            (F.least(doc_end, F.col("block_start") + block_words) - piece_start).alias(
                "n_words"
            ),
        )
        slots = build_source_schedule(
            spark, [-(-target_words // block_words) for *_, target_words in plan_rows]
        )
        slots = slots.withColumn("block_start", F.col("block") * block_words)
        return pieces.join(slots.hint("merge"), ["source_no", "block_start"]).select(
            "slot",
            "slot_offset",
            "source",
            "serial",
            "row",
            "epoch",
            "first_word",
            "n_words",
        )


def with_piece_texts(pieces: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``doc_id`` and the piece's ``text`` to each piece of a mix built from ``docs``.

    Whitespace after each word is preserved. Each text is shuffled and split once for all its pieces.
    """
    piece_cols = [name for name in pieces.columns if name not in ("serial", "row")]
    pieces_by_doc = pieces.groupBy("serial", "row").agg(
        F.collect_list(F.struct(*piece_cols)).alias("pieces")
    )
    texts = docs.select(row_key(), "text").dropDuplicates(["row"])

    def extract_piece_texts(words):
        def with_text(piece):
            piece_words = F.slice(
                words, (piece.first_word + 1).cast("int"), piece.n_words.cast("int")
            )
            return piece.withField("text", F.array_join(piece_words, ""))

        return F.transform("pieces", with_text)

    words_with_whitespace = F.regexp_extract_all(
        "text", F.lit(f"{WORD_PATTERN}[{WHITESPACE_CHARS}]*"), 0
    )
    return pieces_by_doc.join(texts, "row").select(
        "row.doc_id", F.inline(let(words_with_whitespace, extract_piece_texts))
    )
