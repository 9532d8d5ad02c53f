"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. An n-gram is encoded by permuting its letter
vectors by position and multiplying them (binding). A text's profile is the sum of its n-gram
vectors (bundling), and a language's prototype is the sum of its texts' profiles. Letter vectors are
derived by hashing code points, so every script is supported without a lookup table.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.documents import sample_labelled_documents, sanitized_text
from foldwise.llm.numeric import normalize_rows
from foldwise.llm.words import split_batches, make_text_udf
from foldwise.operators.batches import splitmix64, sum_over_batches
from foldwise.session import create_local_df
from foldwise.sources.outputs import publish_table

UNDETERMINED = "und"

_NGRAM_LENGTH = 3
_CODE_POINT_BITS = 21
_SEPARATOR = ord(" ")
_BATCH_LIMITS = {"max_bytes": 1 << 19, "max_rows": 96}
_NGRAMS_PER_BATCH = 4096
# Buckets for the training histogram of text sizes, where size is the number of distinct n-grams.
_SIZE_BUCKETS = 2 ** (np.arange(256) / 8)
# A text must reach this fraction of the expected score for its size and language.
_MIN_SHARE = 0.25


def _build_letter_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points, with one separator around each word, and their text indices.

    Combining marks stay with their letters. Texts without letters are skipped.
    """
    lowered = pc.utf8_lower(texts)
    joined = "".join(f" {text} " for text in lowered.to_pylist())
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    sizes = pc.utf8_length(lowered).to_numpy() + 2
    starts = np.cumsum(sizes) - sizes

    unique_code_points = np.flatnonzero(np.bincount(code_points))
    categories = np.zeros(unique_code_points[-1] + 1, np.uint8)
    categories[unique_code_points] = [
        ord(unicodedata.category(chr(cp))[0]) for cp in unique_code_points
    ]
    categories = categories[code_points]
    is_letter = categories == ord("L")
    in_word = is_letter | (categories == ord("M"))
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[starts] = True
    keep_mask &= np.repeat(np.logical_or.reduceat(is_letter, starts), sizes)
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    return (
        np.where(in_word, code_points, _SEPARATOR)[keep_mask].astype(np.int64),
        text_ids[keep_mask],
    )


def _distinct_code_points(texts: pa.Array) -> np.ndarray:
    """Return the distinct code points in the texts' n-grams."""
    return np.unique(_build_letter_stream(texts)[0])


def _encode_ngrams(ngrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode packed n-grams as bit vectors (1 for -1, 0 for +1), so XOR acts as multiplication."""
    lanes = np.arange(dimensions // 64)
    encoded = np.zeros((len(ngrams), len(lanes)), np.uint64)
    for position in range(_NGRAM_LENGTH):
        code_points = (ngrams >> (position * _CODE_POINT_BITS)) % (
            1 << _CODE_POINT_BITS
        )
        alphabet, letter_ids = np.unique(code_points, return_inverse=True)
        vectors = splitmix64(alphabet[:, None] * len(lanes) + lanes)
        encoded ^= np.roll(vectors, position, axis=1)[letter_ids]
    return np.unpackbits(encoded.view(np.uint8), axis=1)


def compute_profiles(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Return the unit-length profile of each text, or zeros for a text without letters.

    Each n-gram is weighted by the rounded square root of its count, so that frequent n-grams do not
    dominate. Integer weights keep the sums exact, regardless of how texts are batched.
    """
    return _compute_profiles_and_sizes(texts, dimensions)[0]


def _compute_profiles_and_sizes(
    texts: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    letters, text_ids = _build_letter_stream(texts)
    num_ngrams = max(len(letters) - _NGRAM_LENGTH + 1, 0)
    packed = sum(
        letters[i : i + num_ngrams] << (i * _CODE_POINT_BITS)
        for i in range(_NGRAM_LENGTH)
    )
    within_text = text_ids[:num_ngrams] == text_ids[_NGRAM_LENGTH - 1 :]
    dict_encoded = pa.array(packed[within_text]).dictionary_encode()
    ngrams = dict_encoded.dictionary.to_numpy()
    flat_indices = (
        dict_encoded.indices.to_numpy() * len(texts)
        + text_ids[:num_ngrams][within_text]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    weights = np.zeros((len(ngrams), len(texts)), np.float32)
    weights.flat[flat_indices] = np.rint(np.sqrt(counts))

    profiles = np.zeros((len(texts), dimensions))
    for start in range(0, len(ngrams), _NGRAMS_PER_BATCH):
        chunk = slice(start, start + _NGRAMS_PER_BATCH)
        negative_weights = weights[chunk].T @ _encode_ngrams(
            ngrams[chunk], dimensions
        ).astype(np.float32)
        profiles += weights[chunk].sum(axis=0)[:, None] - 2 * negative_weights
    return normalize_rows(profiles), np.bincount(
        flat_indices % len(texts), minlength=len(texts)
    )


def _expected_score(size: np.ndarray, diversity: np.ndarray) -> np.ndarray:
    """Return the expected cosine similarity between a text and its language's prototype.

    The score approaches 1 as ``size`` grows, more slowly for languages with higher ``diversity``.
    """
    return np.sqrt(size / (size + diversity))


def _estimate_diversity(profile_sum: np.ndarray, size_counts: np.ndarray) -> float:
    """Return the diversity that best fits the pairwise similarity of the summed profiles.

    The cosine similarity of two texts is roughly the product of their expected scores.
    Self-similarity is excluded because it would underestimate the diversity of a language with few
    texts. Returns infinity if there are fewer than two texts.
    """
    if size_counts.sum() < 2:
        return np.inf
    expected = _expected_score(_SIZE_BUCKETS, _SIZE_BUCKETS[:, None])
    pairwise_sums = (expected @ size_counts) ** 2 - expected**2 @ size_counts
    return float(
        _SIZE_BUCKETS[
            np.abs(
                pairwise_sums - (profile_sum @ profile_sum - size_counts.sum())
            ).argmin()
        ]
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """A language identification model.

    Each language has a unit-length prototype and a diversity estimate (``varieties``). ``alphabet``
    holds all code points seen in training.
    """

    languages: tuple[str, ...]
    prototypes: np.ndarray
    varieties: tuple[float, ...] = ()
    alphabet: tuple[int, ...] = ()

    @classmethod
    def fit(
        cls, docs: DataFrame, dimensions: int = 2048, rows_per_language: int = 2000
    ) -> LanguageProfiles:
        """Train on the full text of at most ``rows_per_language`` documents per ``lang``.

        Documents with a null id, a null language or no letters are ignored.
        """
        if dimensions % 64 or dimensions < 64 * _NGRAM_LENGTH:
            raise ValueError("dimensions must be a multiple of 64, and at least 192")
        labels = docs.select("doc_id", F.col("lang").alias("label"))
        sample = sample_labelled_documents(docs, labels, rows_per_language)
        languages = sorted(
            row["label"] for row in sample.select("label").distinct().collect()
        )
        shape = len(languages), dimensions + len(_SIZE_BUCKETS)

        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            sums = np.zeros(shape)
            for chunk in split_batches([batch], **_BATCH_LIMITS):
                language_ids = pc.index_in(
                    chunk["label"], pa.array(languages)
                ).to_numpy()
                vectors, sizes = _compute_profiles_and_sizes(chunk["text"], dimensions)
                np.add.at(sums[:, :dimensions], language_ids, vectors)
                np.add.at(
                    sums,
                    (language_ids, dimensions + _SIZE_BUCKETS.searchsorted(sizes)),
                    sizes > 0,
                )
            return sums

        def extract_letters(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                yield pa.record_batch({"letter": _distinct_code_points(batch["text"])})

        sums, size_counts = np.hsplit(
            sum_over_batches(sample, aggregate_batch, shape), [dimensions]
        )
        trained_ids = np.flatnonzero(sums.any(axis=1))
        diversities = tuple(
            _estimate_diversity(sums[i], size_counts[i]) for i in trained_ids
        )
        letter_rows = (
            sample.mapInArrow(extract_letters, "letter bigint").distinct().collect()
        )
        alphabet = tuple(sorted(row["letter"] for row in letter_rows))
        return cls(
            tuple(languages[i] for i in trained_ids),
            normalize_rows(sums[trained_ids]),
            diversities,
            alphabet,
        )

    @property
    def chance_score(self) -> float:
        """Three standard deviations of the cosine similarity between unrelated vectors."""
        return 3 / self.prototypes.shape[1] ** 0.5

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the nearest language as ``lang_pred`` and its cosine similarity as ``score``.

        Each row, including duplicates, is scored independently on its full text. Existing columns
        with those two names are overwritten, and all others pass through. Ties resolve to the first
        language, and negative similarities are clipped to 0. Null texts and texts without letters
        get ``und`` and 0, as do all texts if the model has no languages.
        """
        scored = docs.withColumn("score", self._nearest())
        return scored.withColumns(
            {name: F.col("score")[name] for name in ("lang_pred", "score")}
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float | None = None
    ) -> DataFrame:
        """Drop documents that are predicted as ``und`` or score below ``min_score``.

        By default, a text must reach both ``chance_score`` and a quarter of the expected score for
        its size and language, because random text also scores higher as it gets longer. If a text
        is so short that the second threshold is below ``chance_score`` for every language, it is
        kept as long as all its letters were seen in training.

        A null ``lang`` is filled with the prediction, and all other values are unchanged. A model
        with no languages cannot score texts, so it only drops documents without letters.
        """
        if not self.languages:
            return docs.where(F.col("text").rlike(r"\p{L}"))
        scored = docs.select(
            F.struct("*").alias("doc"), self._nearest().alias("nearest")
        )
        prediction = F.col("nearest.lang_pred")
        score = F.col("nearest.score")
        is_confident = (
            F.col("nearest.resembles") if min_score is None else score >= min_score
        )
        identified = scored.where((prediction != UNDETERMINED) & is_confident)
        filled_doc = F.col("doc").withField("lang", F.coalesce("doc.lang", prediction))
        return identified.select(filled_doc.alias("doc")).select("doc.*")

    def save(self, path: str) -> None:
        """Write the profiles to a new path."""
        row = list(self.languages), self.prototypes.shape[1], self.prototypes.tolist()
        row += list(self.varieties), list(self.alphabet)
        schema = (
            "languages array<string>, dimensions int, prototypes array<array<double>>"
        )
        schema += ", varieties array<double>, alphabet array<int>"
        publish_table(create_local_df(SparkSession.active(), [row], schema), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageProfiles:
        """Read profiles written by ``save``."""
        languages, dimensions, prototypes, *calibration = spark.read.parquet(
            str(path)
        ).first()
        prototypes = np.array(prototypes).reshape(-1, dimensions)
        return cls(tuple(languages), prototypes, *map(tuple, calibration))

    def _nearest(self) -> Column:
        labels = [UNDETERMINED, *self.languages]
        prototypes = self.prototypes
        diversities = np.array(
            [np.inf, *(self.varieties or [np.inf] * len(self.languages))]
        )
        chance_score = self.chance_score
        alphabet = self.alphabet

        def check_confidence(
            texts: pa.Array, sizes: np.ndarray, cosines: np.ndarray
        ) -> np.ndarray:
            thresholds = _MIN_SHARE * _expected_score(sizes[:, None], diversities)
            nearest_threshold = thresholds[
                np.arange(len(sizes)), cosines.argmax(axis=1)
            ]
            is_confident = cosines.max(axis=1) >= np.maximum(
                nearest_threshold, chance_score
            )
            is_short = thresholds.any(axis=1) & (thresholds.max(axis=1) < chance_score)
            for i in np.flatnonzero(is_short & ~is_confident):
                is_confident[i] = np.isin(
                    _distinct_code_points(texts.slice(i, 1)), alphabet
                ).all()
            return is_confident

        def predict_language(texts: pa.Array) -> pa.Array:
            vectors, sizes = _compute_profiles_and_sizes(texts, prototypes.shape[1])
            undetermined_scores = np.where(vectors.any(axis=1), -np.inf, 0)
            cosines = np.column_stack(
                [undetermined_scores, vectors @ prototypes.T]
            ).round(9)
            columns = pa.array(labels).take(cosines.argmax(axis=1)), cosines.max(
                axis=1
            ).clip(0, 1)
            columns += (check_confidence(texts, sizes, cosines),)
            return pa.StructArray.from_arrays(
                columns, ["lang_pred", "score", "resembles"]
            )

        return_type = "lang_pred string, score double, resembles boolean"
        return make_text_udf(predict_language, return_type, **_BATCH_LIMITS)(
            sanitized_text()
        )
