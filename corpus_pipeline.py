"""Build a training mix from raw documents: language ID, deduplication, decontamination, mixing.

Each stage takes a session, the output of the previous stage, and the input table directory. Nulls
and duplicates are handled as documented by the stage's operator, and empty input produces empty
output. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.cli import main
from foldwise.llm.decontamination import drop_leaking
from foldwise.llm.documents import read_corpus_table, read_documents
from foldwise.llm.language import LanguageProfiles
from foldwise.llm.line_chunks import remove_repeated_chunks, uncut_texts
from foldwise.llm.mixing import SizedCorpus, with_piece_texts
from foldwise.llm.near_duplicates import drop_near_duplicates
from foldwise.llm.queries import standard_targets
from foldwise.llm.words import WORD_PATTERN
from foldwise.session import tidy
from foldwise.sources.outputs import Run


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the corpus's language profiles or contain no letters."""
    return LanguageProfiles.fit(docs).keep_identified(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks, drop documents with no words left, and update ``n_chars``."""
    deduped_df = remove_repeated_chunks(docs).where(F.col("text").rlike(WORD_PATTERN))
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates.

    Line deduplication has already removed the lines that near duplicates share, so the original
    texts are compared as well.
    """
    return drop_near_duplicates(
        docs, earlier=uncut_texts(docs, read_documents(spark, sf_dir))
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return drop_leaking(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix as text segments, to be read in ``slot, slot_offset`` order."""
    corpus = SizedCorpus.measure(docs)
    return with_piece_texts(corpus.mix(standard_targets(corpus)), docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and write each output. Reuse ``out_dir`` to resume."""
    outputs = Run.over_tables(
        spark, "corpus_pipeline", out_dir, sf_dir, "documents", "benchmark"
    )
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = tidy(outputs.table)(name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
