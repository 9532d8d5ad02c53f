"""Corpus table schemas and readers, and helpers for joining findings and labels to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.hashing import UNIFORM_BITS, uniform_bits
from foldwise.operators.joins import unsalted_lookup
from foldwise.operators.ranking import top_k_per_group
from foldwise.session import (
    collect_bounded,
    materialize,
    parallelism,
    create_local_df,
    repartition_if_small,
    materialize_as_parquet,
)
from foldwise.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
MAX_LABELS = 1000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs so that every core is used."""
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def sanitized_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit(""))).alias(name)


def row_key() -> Column:
    """Return ``row``, a non-null key that distinguishes documents with null or duplicate ids."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash")).alias("row")


def id_sort_key(doc_id: Column, *tiebreakers: Column) -> Column:
    """Return a sort key that orders by id, nulls last, and then by ``tiebreakers``."""
    return F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), *tiebreakers)


def join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to ``findings``, nesting the document columns in a ``doc`` struct.

    ``findings`` must be materialized and unique on ``row``.
    """
    keyed_docs = docs.select(row_key(), F.struct("*").alias("doc"))
    return unsalted_lookup(keyed_docs, findings, "row", how)


def is_held_out(num_folds: int, fold: int) -> Column:
    """Test if the CRC-32 of the id string modulo ``num_folds`` is ``fold``; false for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, rows_per_label: int
) -> DataFrame:
    """Return ``text, label, weight`` for a sample of up to ``rows_per_label`` documents per label.

    ``labels`` has ``doc_id`` and ``label`` columns. Ids are sampled by hash before any text is
    read. ``weight`` is the number of labelled rows that each sampled row represents. Null ids, null
    labels and labels without a matching document are ignored, and a duplicate id is sampled at most
    once per label. Raises an error if there are more than ``MAX_LABELS`` distinct labels.
    """
    spark = docs.sparkSession
    non_null_labels = labels.select("doc_id", "label").dropna()
    matched_labels = materialize_as_parquet(
        non_null_labels.join(
            docs.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"
        )
    )
    counts = matched_labels.groupBy("label").count()
    counts = create_local_df(
        spark, collect_bounded(counts, "labels", MAX_LABELS), counts.schema.toDDL()
    )
    id_hash = uniform_bits(F.col("doc_id"))
    weight = F.col("count") / rows_per_label
    # Prefilter to about twice the sample size so that no label sends all its rows to one task.
    candidates = matched_labels.join(F.broadcast(counts), "label").where(
        id_hash * weight < 2 << UNIFORM_BITS
    )
    sampled_ids = top_k_per_group(
        candidates.distinct(), rows_per_label, [id_hash, "doc_id"], ["label"]
    )
    sampled_ids = sampled_ids.select(
        "doc_id", "label", F.greatest(weight, F.lit(1.0)).alias("weight")
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_ids), "doc_id")
    sample = texts.groupBy(*sampled_ids.columns).agg(F.max("text").alias("text"))
    return materialize(
        sample.select(sanitized_text(), "label", "weight").repartition(
            parallelism(spark)
        )
    )
