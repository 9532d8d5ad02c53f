"""A k-nearest-neighbours classifier for text quality.

Texts are encoded as hashed TF-IDF vectors of their words and word shapes, then reduced to a few
dimensions with latent semantic analysis (Deerwester et al., 1990). The training vectors are
broadcast, and each task multiplies blocks of its documents by them. The corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.documents import sample_labelled_documents, sanitized_text
from foldwise.llm.numeric import normalize_rows
from foldwise.llm.words import (
    WORD_PATTERN,
    TokenizedTexts,
    split_batches,
    make_text_udf,
)
from foldwise.operators.batches import to_matrix, as_vectors, sum_over_batches
from foldwise.session import materialize, create_local_df
from foldwise.sources.outputs import publish_table

# A word shape collapses each run of capitals, other letters or digits to one character: "Aa,", "A!!".
_WORD_SHAPE_PATTERNS = ((r"[\p{Ll}\p{Lo}\pM]+", "a"), (r"\p{Lu}+", "A"), (r"\pN+", "0"))
_POWER_ITERATIONS = 4
_MAX_PRODUCTS_PER_BLOCK = 1 << 19
_TIE_TOLERANCE = 1e-9


def compute_term_weights(texts: pa.Array, n_buckets: int) -> np.ndarray:
    """Return the square root of the term frequency for each text and hash bucket.

    Each word yields two terms: its lowercase form and its shape. A word that repeats the previous
    word gets a special shape. One eighth of the buckets is reserved for shapes.
    """
    words = TokenizedTexts.split(texts)
    shapes = words.vocabulary
    for pattern, replacement in _WORD_SHAPE_PATTERNS:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    row_offsets = np.repeat(np.arange(len(texts)) * n_buckets, words.sizes)
    differs_from_prev = (np.diff(words.codes, prepend=-1) != 0) | (
        np.diff(row_offsets, prepend=-1) != 0
    )
    n_shape_buckets = max(n_buckets // 8, 1)
    shape_buckets = (
        words.respelled(shapes).hashes() % n_shape_buckets * differs_from_prev
    )
    word_buckets = n_shape_buckets + words.lower().hashes() % (
        n_buckets - n_shape_buckets
    )
    flat_indices = (
        np.stack([shape_buckets, word_buckets]).astype(np.int64) + row_offsets
    )
    counts = np.bincount(flat_indices.ravel(), minlength=len(texts) * n_buckets)
    return np.sqrt(counts, dtype=np.float32).reshape(len(texts), n_buckets)


@dataclass(frozen=True)
class LatentSpace:
    """An LSA projection.

    ``rarity`` is the inverse document frequency (IDF) of each term bucket, and the columns of
    ``basis`` are the leading right singular vectors.
    """

    rarity: np.ndarray
    basis: np.ndarray

    @classmethod
    def fit(cls, terms_df: DataFrame, n_buckets: int, dimensions: int) -> LatentSpace:
        """Fit to a materialized ``terms`` column by subspace iteration, with one scan per step."""

        def count_doc_frequencies(batch: pa.RecordBatch) -> np.ndarray:
            return np.append(
                (to_matrix(batch["terms"]) > 0).sum(axis=0), batch.num_rows
            )

        counts = sum_over_batches(terms_df, count_doc_frequencies, (n_buckets + 1,))
        idf = 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))
        basis = np.random.default_rng(0).standard_normal(
            (n_buckets, min(dimensions, n_buckets))
        )

        def apply_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
            tfidf = normalize_rows(to_matrix(batch["terms"]) * idf)
            return tfidf.T @ (tfidf @ basis)

        for _ in range(_POWER_ITERATIONS):
            product = sum_over_batches(terms_df, apply_gram_matrix, basis.shape)
            singular_vectors, singular_values, _ = np.linalg.svd(
                product, full_matrices=False
            )
            basis = singular_vectors * (
                singular_values > _TIE_TOLERANCE * singular_values[0]
            )
        return cls(idf, basis)

    def embed(self, term_weights: np.ndarray) -> np.ndarray:
        """Project each row of term weights to a unit vector in the latent space."""
        return normalize_rows((term_weights * self.rarity) @ self.basis)


def knn_vote(
    vectors: np.ndarray, train_vectors: np.ndarray, label_weights: np.ndarray, k: int
) -> np.ndarray:
    """Return the cosine-weighted fraction of label 1 among each vector's ``k`` nearest neighbours.

    ``label_weights`` has one row per training vector, with its sample weight in the column of its
    label. Neighbours tied with the k-th are included, and those with a cosine similarity of 0 or
    less are ignored. A vector with no neighbours scores 0.
    """
    votes = np.zeros((len(vectors), 2))
    if len(train_vectors):
        block_size = max(_MAX_PRODUCTS_PER_BLOCK // len(train_vectors), 1)
        kth = max(len(train_vectors) - k, 0)
        for start in range(0, len(vectors), block_size):
            similarities = vectors[start : start + block_size] @ train_vectors.T
            threshold = np.partition(similarities, kth, axis=1)[:, [kth]]
            similarities *= similarities >= np.maximum(
                threshold - _TIE_TOLERANCE, _TIE_TOLERANCE
            )
            votes[start : start + block_size] = similarities @ label_weights
    return (votes[:, 1] / np.maximum(votes.sum(axis=1), _TIE_TOLERANCE)).round(9)


@dataclass(frozen=True)
class KnnQualityModel:
    """A k-NN model holding unit-length training ``vectors`` and their label weights (``ballots``)."""

    space: LatentSpace
    vectors: np.ndarray
    ballots: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        rows_per_label: int = 4000,
        n_buckets: int = 2048,
        dimensions: int = 48,
    ) -> KnnQualityModel:
        """Train on ``doc_id, label`` rows, where 1 is good and 0 is poor; other labels are ignored.

        At most ``rows_per_label`` texts are sampled per label, which limits the broadcast to
        ``2 * rows_per_label * dimensions`` values. Texts without words are excluded.
        """

        def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                terms = as_vectors(compute_term_weights(batch["text"], n_buckets))
                yield batch.drop_columns("text").append_column("terms", terms)

        sample = sample_labelled_documents(
            docs, labels.where(F.col("label").isin(0, 1)), rows_per_label
        )
        sample = sample.where(F.col("text").rlike(WORD_PATTERN)).withColumn(
            "label", F.col("label") == 1
        )
        schema = "label boolean, weight double, terms array<{}>"
        terms_df = materialize(sample.mapInArrow(featurize, schema.format("float")))
        space = LatentSpace.fit(terms_df, n_buckets, dimensions)

        def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = as_vectors(space.embed(to_matrix(batch["terms"])))
                yield batch.drop_columns("terms").append_column("terms", vectors)

        train_table = terms_df.mapInArrow(embed, schema.format("double")).toArrow()
        vectors = (
            pc.list_flatten(train_table["terms"])
            .to_numpy()
            .reshape(-1, space.basis.shape[1])
        )
        is_positive = train_table["label"].to_numpy()
        weights = train_table["weight"].to_numpy()
        return cls(
            space,
            vectors,
            np.column_stack([~is_positive * weights, is_positive * weights]),
        )

    def score(self, docs: DataFrame, neighbors: int = 15) -> DataFrame:
        """Add ``score``, the similarity-weighted fraction of good texts among the nearest neighbours.

        Each row is scored independently on its full text, including duplicates. An existing
        ``score`` column is overwritten; other columns are preserved. All neighbours tied for last
        place are included. Null texts and texts without words have no neighbours and score 0, as
        does every text if the model has no training vectors.
        """
        space = self.space
        train_broadcast = docs.sparkSession.sparkContext.broadcast(
            (self.vectors, self.ballots)
        )

        def score_texts(texts: pa.Array) -> pa.Array:
            vectors = space.embed(compute_term_weights(texts, len(space.rarity)))
            return pa.array(knn_vote(vectors, *train_broadcast.value, neighbors))

        return docs.withColumn(
            "score", make_text_udf(score_texts, "double")(sanitized_text())
        )

    def save(self, path: str) -> None:
        """Write the model to ``path``, which must not already be in use."""
        arrays = self.space.rarity, self.space.basis, self.vectors, self.ballots
        schema = (
            "rarity array<double>, basis array<array<double>>, vectors array<array<double>>, "
            "ballots array<array<double>>"
        )
        publish_table(
            create_local_df(
                SparkSession.active(), [[a.tolist() for a in arrays]], schema
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KnnQualityModel:
        """Load a model written by ``save``."""
        idf, basis, vectors, label_weights = map(
            np.array, spark.read.parquet(str(path)).first()
        )
        vectors = vectors.reshape(-1, basis.shape[1])
        return cls(LatentSpace(idf, basis), vectors, label_weights.reshape(-1, 2))
