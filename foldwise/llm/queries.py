"""Report queries that run each corpus operator on the standard tables in a data directory."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.credentials import DETECTORS, SecretScan
from foldwise.llm.decontamination import ContaminationSearch
from foldwise.llm.documents import (
    is_held_out,
    read_corpus_table,
    read_documents,
    row_key,
)
from foldwise.llm.language import LanguageProfiles
from foldwise.llm.line_chunks import remove_repeated_chunks
from foldwise.llm.manifest import Manifest
from foldwise.llm.mixing import SizedCorpus, Source, compute_capped_targets
from foldwise.llm.near_duplicates import duplicate_classes
from foldwise.llm.periodic_runs import collapse_runs
from foldwise.llm.quality_rules import (
    base_rules,
    first_rejection,
    plan_cascade,
    sample_for_planning,
    style_rules,
    text_metrics,
)
from foldwise.llm.quality_votes import KnnQualityModel
from foldwise.llm.token_ledger import TokenLedger, Tokenizer
from foldwise.llm.toxicity import ToxicityModel
from foldwise.llm.warc import PAGE_ID_HEADER, read_archives, write_archives
from foldwise.llm.words import split_words
from foldwise.operators.joins import lookup, unsalted_lookup
from foldwise.session import (
    new_temp_path,
    create_local_df,
    repartition_if_small,
    materialize_as_parquet,
    tidy,
)
from foldwise.sources.outputs import Run

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
TOKENIZERS = ("byte_bpe_50k", "byte_bpe_multi_50k")


def standard_targets(corpus: SizedCorpus) -> dict[Source, float]:
    """Allocate the corpus's total word count across its sources, cycling through weights 5, 2, 1."""
    sizes = corpus.source_sizes
    weights = dict(zip(sizes, cycle(SOURCE_WEIGHTS)))
    return compute_capped_targets(sizes, weights, sum(sizes.values()), MAX_EPOCHS)


@tidy
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to their target sizes and count the words sampled from each document."""
    corpus = SizedCorpus.measure(read_documents(spark, data_dir))
    targets = standard_targets(corpus)
    sampled_counts = (
        corpus.mix(targets)
        .groupBy("serial")
        .agg(F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"))
    )
    source_stats = [
        (name, size, targets[name]) for name, size in corpus.source_sizes.items()
    ]
    sources = create_local_df(
        spark, source_stats, "name string, source_size bigint, target double"
    )
    return (
        corpus.rows.join(
            F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
        )
        .join(sampled_counts, "serial", "left")
        .select(
            "row.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "first_slot",
        )
        .fillna({"taken": 0})
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, name: str, held_out: Column
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    return labels.select("doc_id", F.col(name).alias("label"))


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


@tidy
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(5, 0)
    model = ToxicityModel.fit(
        docs, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _select_predictions(model.score(docs), held_out, 0.5)


@tidy
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out 25% of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(4, 2)
    model = KnnQualityModel.fit(
        docs, _read_training_labels(spark, data_dir, "quality", held_out)
    )
    return _select_predictions(model.score(docs), held_out, 0.7)


@tidy
def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 20% of them from training."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(5, 0)
    predictions = LanguageProfiles.fit(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


@tidy
def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for every text and apply the style rules to those that pass the base rules."""
    docs = read_documents(spark, data_dir)
    metrics = text_metrics(F.col("words"))

    def with_metrics(df: DataFrame) -> DataFrame:
        return df.withColumn("words", split_words(F.col("text"))).withColumns(metrics)

    metric_cols = {name: F.col(name) for name in metrics}
    too_short, repetitive = (rule.rejects for rule in base_rules(metric_cols))
    base_failed = too_short | repetitive
    steps = plan_cascade(
        with_metrics(sample_for_planning(docs)), style_rules(metric_cols)
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & first_rejection(steps).isNull(),
    }
    return with_metrics(docs).withColumns(flags).select("doc_id", *metrics, *flags)


@tidy
def archive_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back, and resolve each revisit to its response."""
    archive_dir = out_dir or new_temp_path(spark, "archives")
    write_archives(
        repartition_if_small(read_corpus_table(spark, data_dir, "pages"), "page_id"),
        archive_dir,
    )
    headers = F.col("headers")
    records = read_archives(spark, archive_dir).select(
        headers[PAGE_ID_HEADER].cast("bigint").alias("page_id"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        "payload_digest",
        headers["warc-type"].alias("record_type"),
        F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "response"
        ),
    )
    records = materialize_as_parquet(records)
    is_response = F.col("record_type") == "response"
    responses = records.where(is_response).drop("record_type").distinct()
    revisits = records.where(~is_response).select("page_id", "record_type", "response")
    resolved = lookup(
        revisits, responses.withColumnRenamed("page_id", "refers_to"), "response"
    )
    return (
        records.where(is_response)
        .unionByName(resolved, allowMissingColumns=True)
        .drop("response")
    )


@tidy
def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each text the chunks of lines that occur earlier in the corpus."""
    texts = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_chunks(texts, count="n_removed_lines")


@tidy
def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated by a benchmark item and report the best alignment for each."""
    docs = read_documents(spark, data_dir)
    contamination = ContaminationSearch.of(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).summary()
    return (
        unsalted_lookup(docs.select(row_key()), contamination, "row")
        .select(
            "row.doc_id", F.isnotnull("best").alias("contaminated"), "n_items", "best.*"
        )
        .fillna(0, ["n_items", "similarity", "score"])
    )


@tidy
def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class, whose first document is its ID and is kept."""
    classes = duplicate_classes(read_documents(spark, data_dir))
    return classes.select(
        "doc_id", "class_id", "class_size", F.col("is_first").alias("kept")
    )


@tidy
def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets and linked credential parts in each document as ``kind:start:end``.

    Standalone spans are also counted by kind and hashed into ``base_sha256``.
    """
    docs = read_documents(spark, data_dir)
    standalone_kinds = [d.kind for d in DETECTORS if d.stands_alone]
    spans = F.coalesce("spans", F.array())

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        formatted = F.transform(
            span_array, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return unsalted_lookup(
        docs.select(row_key()), SecretScan.of(docs).spans(), "row"
    ).select(
        "row.doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in standalone_kinds
        ),
        F.sha2(format_spans(filter_spans(*standalone_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


@tidy
def token_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize a token ``ledger`` from the documents and return its totals."""
    run = Run.over_tables(spark, "token_counts", out_dir, data_dir, "documents")
    ledger = TokenLedger(
        spark, run.path("ledger"), list(map(Tokenizer.read, TOKENIZERS))
    )
    ledger.commit("documents", upserts=read_documents(spark, data_dir))
    return ledger.totals()


@tidy
def document_proofs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the Merkle ``manifest`` of the documents and return each document's inclusion proof."""
    run = Run.over_tables(spark, "document_proofs", out_dir, data_dir, "documents")
    docs = read_documents(spark, data_dir)
    return run.saved("manifest", Manifest, lambda: Manifest.build(docs)).proofs()


def collapsed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its consecutive repeats removed, along with the detected runs."""
    return collapse_runs(read_documents(spark, data_dir).select("doc_id", "text"))
