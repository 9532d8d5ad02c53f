"""Toxicity classification based on compression distance.

One Zstandard dictionary is trained on toxic text and one on non-toxic text. Each window of a
document is compressed with both, and the bytes saved by the toxic dictionary are used as a feature.

Two design choices reduce noise in that signal. First, toxic documents consist mostly of ordinary
words, so dictionaries selected by frequency alone would differ mainly by chance. Instead, both
share the same common words, and each adds those significantly more frequent in its own class.
Second, each word is encoded as two fixed-width hash codes, for its stem and its full form, so the
compressor cannot match arbitrary substrings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.documents import sample_labelled_documents, sanitized_text
from foldwise.llm.numeric import fit_calibration, sigmoid
from foldwise.llm.words import (
    TokenizedTexts,
    expand_sizes,
    rolling_hashes,
    split_batches,
    make_text_udf,
)
from foldwise.operators.batches import to_matrix, as_vectors, runs, splitmix64
from foldwise.operators.ranking import top_k_per_group
from foldwise.session import materialize, create_local_df
from foldwise.sources.outputs import publish_table

_STEM_LENGTH = 5
_COMMON_CODES = 1024
_MIN_RATE_RATIO = 5
_NUM_FOLDS = 5
# Search grids for the minimum G statistic per code and the minimum bytes saved per window.
_SIGNIFICANCE_GRID = (8, 12, 18, 30, 60)
_THRESHOLD_GRID = (2, 4, 8)


@dataclass(frozen=True)
class TextWindows:
    """Texts encoded as word codes and split into non-overlapping windows that cover every word."""

    codes: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray
    text_words: np.ndarray

    @classmethod
    def cut(cls, texts: pa.Array, window_words: int) -> TextWindows:
        """Encode texts and split them into windows, ignoring case and punctuation."""
        words = TokenizedTexts.split(texts).bare()
        stems = words.respelled(
            pc.utf8_slice_codeunits(words.vocabulary, 0, _STEM_LENGTH)
        )
        codes = np.column_stack([splitmix64(stems.hashes()), words.hashes()])
        text_indices, positions = expand_sizes(-(-words.sizes // window_words))
        bounds = np.append(
            words.offsets[text_indices] + positions * window_words, len(codes)
        )
        return cls(codes, bounds, text_indices, words.sizes)

    def compressed_sizes(self, dictionary: bytes) -> np.ndarray:
        """Return the size in bytes of each window when compressed with ``dictionary``."""
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            window_log=22,
            hash_log=16,
            chain_log=16,
            search_log=3,
            min_match=6,
        )
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, zstandard.DICT_TYPE_RAWCONTENT
        )
        compress = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=params
        ).compress
        content = self.codes.tobytes()
        spans = pairwise((self.bounds * 2 * self.codes.itemsize).tolist())
        return np.array(
            [len(compress(content[start:end])) for start, end in spans], np.int64
        )

    def evidence(self, savings: np.ndarray, threshold: int) -> np.ndarray:
        """Return features per text: intercept, log total savings and log word count.

        Only windows that save at least ``threshold`` bytes contribute to the total.
        """
        saved = np.bincount(
            self.owners, savings * (savings >= threshold), len(self.text_words)
        )
        saved_codes = saved / self.codes.itemsize
        return np.column_stack(
            [np.ones(len(saved)), *np.log1p([saved_codes, self.text_words])]
        )


def _is_class_indicator(
    doc_freqs: np.ndarray, n_texts: np.ndarray, significance: float
) -> np.ndarray:
    """Flag, per code and class, whether the code is overrepresented by G-test and rate ratio."""
    observed = np.stack([doc_freqs, n_texts - doc_freqs])
    expected = observed.sum(axis=2, keepdims=True) * n_texts / max(n_texts.sum(), 1)
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    significant = 2 * (observed * np.log(ratios)).sum(axis=(0, 2)) >= significance
    rates = doc_freqs / np.maximum(n_texts, 1)
    return significant[:, None] & (rates >= _MIN_RATE_RATIO * rates[:, ::-1])


@dataclass(frozen=True)
class CompressionDictionaries:
    """The raw content of the non-toxic and toxic Zstandard dictionaries."""

    ordinary: bytes
    toxic: bytes

    @classmethod
    def train(
        cls,
        codes: np.ndarray,
        doc_freqs: np.ndarray,
        n_texts: np.ndarray,
        significance: float,
    ) -> CompressionDictionaries:
        """Build both dictionaries from ``codes``, given per-class document frequencies and totals."""
        is_indicator = _is_class_indicator(doc_freqs, n_texts, significance)
        shared = np.flatnonzero(~is_indicator.any(axis=1))
        shared = shared[np.lexsort([codes[shared], doc_freqs[shared].sum(axis=1)])][
            -_COMMON_CODES:
        ]
        # Put the common words last so that their matches cost the same in both dictionaries.
        return cls(
            *(
                np.append(codes[mask], codes[shared]).tobytes()
                for mask in is_indicator.T
            )
        )

    def savings(self, windows: TextWindows) -> np.ndarray:
        """Return the bytes saved per window by the toxic dictionary over the non-toxic one."""
        return windows.compressed_sizes(self.ordinary) - windows.compressed_sizes(
            self.toxic
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, a per-window savings threshold and calibration coefficients."""

    dictionaries: CompressionDictionaries
    window_words: int
    threshold: int
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        rows_per_label: int = 5000,
        window_words: int = 24,
    ) -> ToxicityModel:
        """Train on ``doc_id, label`` rows, where 1 is toxic and 0 is not; other labels are ignored.

        At most ``rows_per_label`` full texts per label are used. Thresholds are tuned by
        cross-validation, on texts held out from dictionary training. Ties are broken by the lowest
        significance, then the lowest threshold. If there are no labelled texts, the model scores
        every row 0.
        """
        sample = sample_labelled_documents(
            docs, labels.where(F.col("label").isin(0, 1)), rows_per_label
        )
        sample = _deduplicate_and_assign_folds(sample)
        n_texts = np.zeros((_NUM_FOLDS, 2), np.int64)
        for fold, label, count in sample.groupBy("fold", "label").count().collect():
            n_texts[fold, label] = count
        if not n_texts.any():
            return cls(
                CompressionDictionaries(b"", b""),
                window_words,
                1,
                np.array([-np.inf, 0, 0]),
            )

        codes, doc_freqs = _count_document_frequencies(sample, n_texts, window_words)

        def train_on_folds(
            folds: np.ndarray, significance: float
        ) -> CompressionDictionaries:
            counts = doc_freqs[:, folds].sum(axis=1), n_texts[folds].sum(axis=0)
            return CompressionDictionaries.train(codes, *counts, significance)

        train_masks = ~np.eye(_NUM_FOLDS, dtype=bool)
        fold_dictionaries = [
            [train_on_folds(mask, level) for level in _SIGNIFICANCE_GRID]
            for mask in train_masks
        ]
        out_of_fold = _compute_out_of_fold_evidence(
            sample, fold_dictionaries, window_words
        )
        param_grid = list(product(_SIGNIFICANCE_GRID, _THRESHOLD_GRID))
        labels_and_weights = (
            out_of_fold["label"].to_numpy(),
            out_of_fold["weight"].to_numpy(),
        )
        features = np.hsplit(to_matrix(out_of_fold["evidence"]), len(param_grid))
        coefficients, losses = zip(
            *(fit_calibration(x, *labels_and_weights) for x in features)
        )
        best_index = np.argmin(np.round(losses, 9))
        significance, threshold = param_grid[best_index]
        dictionaries = train_on_folds(np.arange(_NUM_FOLDS), significance)
        return cls(dictionaries, window_words, threshold, coefficients[best_index])

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that the text is toxic.

        Each row, including duplicates, is scored independently from all windows of its text. An
        existing ``score`` column is overwritten, and other columns pass through. A text that is
        null or has no words produces no windows and scores 0.
        """
        dictionaries = self.dictionaries
        window_words = self.window_words
        threshold = self.threshold
        coefficients = self.coefficients

        def score_texts(texts: pa.Array) -> pa.Array:
            windows = TextWindows.cut(texts, window_words)
            features = windows.evidence(dictionaries.savings(windows), threshold)
            return pa.array(
                sigmoid(features @ coefficients).round(9) * (windows.text_words > 0)
            )

        return docs.withColumn(
            "score", make_text_udf(score_texts, "double")(sanitized_text())
        )

    def save(self, path: str) -> None:
        """Write the model to ``path``, which must not already exist."""
        contents = self.dictionaries.ordinary, self.dictionaries.toxic
        row = *contents, self.window_words, self.threshold, self.coefficients.tolist()
        schema = (
            "ordinary binary, toxic binary, window_words int, threshold int, "
            "coefficients array<double>"
        )
        publish_table(create_local_df(SparkSession.active(), [row], schema), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Read a model written by ``save``."""
        row = spark.read.parquet(str(path)).first()
        dictionaries = CompressionDictionaries(bytes(row.ordinary), bytes(row.toxic))
        return cls(
            dictionaries, row.window_words, row.threshold, np.array(row.coefficients)
        )


def _deduplicate_and_assign_folds(sample: DataFrame) -> DataFrame:
    """Drop near-duplicate texts and assign each remaining row a cross-validation ``fold``.

    Texts are near-duplicates if their word trigrams have the same MinHash. Keeping them would make
    their rare words look like class indicators.
    """

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.split(texts).bare()
        word_hashes = np.split(words.hashes(), words.offsets[1:-1])
        shingles = (
            rolling_hashes(h, min(len(h), 3)).view(np.int64) for h in word_hashes
        )
        return pa.array([int(h.min()) if len(h) else 0 for h in shingles], pa.int64())

    hashed = sample.withColumn(
        "family", make_text_udf(compute_minhashes, "bigint")("text")
    )
    deduplicated = hashed.groupBy("family", "label", "weight").agg(
        F.max("text").alias("text")
    )
    fold = F.pmod("family", F.lit(_NUM_FOLDS)).alias("fold")
    return materialize(
        deduplicated.select("text", F.col("label").cast("bigint"), "weight", fold)
    )


def _count_document_frequencies(
    sample: DataFrame, n_texts: np.ndarray, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate dictionary codes and their document frequencies by fold and label.

    Codes that appear in at least two texts are tested on the executors. Only class indicators and
    the most frequent remaining codes are collected to the driver.
    """
    train_masks = ~np.eye(_NUM_FOLDS + 1, _NUM_FOLDS, dtype=bool)

    @F.arrow_udf("boolean")
    def is_indicator_in_any_split(cell_counts: pa.Array) -> pa.Array:
        doc_freqs = to_matrix(cell_counts).reshape(-1, _NUM_FOLDS, 2)
        counts = (
            (doc_freqs[:, mask].sum(axis=1), n_texts[mask].sum(axis=0))
            for mask in train_masks
        )
        return pa.array(
            np.any(
                [
                    _is_class_indicator(*pair, min(_SIGNIFICANCE_GRID))
                    for pair in counts
                ],
                (0, 2),
            )
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            windows = TextWindows.cut(batch["text"], window_words)
            text_indices = np.repeat(np.arange(batch.num_rows), 2 * windows.text_words)
            cells = (batch["fold"].to_numpy() * 2 + batch["label"].to_numpy())[
                text_indices
            ]
            codes = windows.codes.ravel().view(np.int64)
            occurrences = pa.table({"code": codes, "cell": cells, "text": text_indices})
            grouped = occurrences.group_by(["code", "cell"], use_threads=False)
            yield from grouped.aggregate([("text", "count_distinct")]).to_batches()

    counts = sample.mapInArrow(
        count_partition, "code bigint, cell bigint, text_count_distinct bigint"
    )
    doc_count = F.col("text_count_distinct")
    cell_sums = [
        F.sum(F.when(F.col("cell") == i, doc_count).otherwise(0))
        for i in range(2 * _NUM_FOLDS)
    ]
    totals = counts.groupBy("code").agg(
        F.array(*cell_sums).alias("holders"), F.sum(doc_count).alias("n")
    )
    flagged = materialize(
        totals.where("n > 1").withColumn(
            "typical", is_indicator_in_any_split("holders")
        )
    )
    fold_freqs = (
        F.col("holders")[2 * i] + F.col("holders")[2 * i + 1] for i in range(_NUM_FOLDS)
    )
    train_freqs = F.posexplode(
        F.array(*(F.col("n") - freq for freq in fold_freqs), "n")
    )
    non_indicators = flagged.where("NOT typical").select("code", "holders", train_freqs)
    common = top_k_per_group(
        non_indicators, _COMMON_CODES, [F.desc("col"), F.desc("code")], ["pos"]
    )
    selected = (
        df.select("code", "holders") for df in (flagged.where("typical"), common)
    )
    candidates = DataFrame.union(*selected).distinct().toArrow().sort_by("code")
    doc_freqs = (
        pc.list_flatten(candidates["holders"]).to_numpy().reshape(-1, _NUM_FOLDS, 2)
    )
    return candidates["code"].to_numpy(), doc_freqs


def _compute_out_of_fold_evidence(
    sample: DataFrame,
    fold_dictionaries: list[list[CompressionDictionaries]],
    window_words: int,
) -> pa.Table:
    """Compute each text's features at every threshold, with dictionaries trained on other folds."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for fold, row_indices in runs(batch["fold"].to_numpy()):
                fold_batch = batch.take(row_indices)
                windows = TextWindows.cut(fold_batch["text"], window_words)
                savings = [
                    dictionaries.savings(windows)
                    for dictionaries in fold_dictionaries[fold]
                ]
                features = np.hstack(
                    [windows.evidence(*s) for s in product(savings, _THRESHOLD_GRID)]
                )
                labelled = fold_batch.select(["label", "weight"])
                yield labelled.append_column("evidence", as_vectors(features))

    return sample.mapInArrow(
        extract_features, "label bigint, weight double, evidence array<double>"
    ).toArrow()
