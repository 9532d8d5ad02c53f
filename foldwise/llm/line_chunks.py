"""Deduplicate repeated line sequences using content-defined chunking in pure Spark SQL.

A rolling hash is computed over the line hashes with a window of two lines. A chunk boundary is
placed between the two lines wherever the hash is a local minimum (Bjørner, Blass and Gurevich,
2010). Boundaries depend only on nearby lines, so a passage is chunked the same way at any position.
A boundary is also placed at every globally unique hash, since no repeated chunk can span it. Where
two consecutive hashes do not always co-occur, one chunk ends and the next starts, and both include
the line they share. All documents containing a shared passage are therefore split exactly at its
ends, even if the surrounding text also repeats. Chunks have at least two lines, and about three on
average. Blank lines (those with no words) are not counted and stay with their chunk. A long line,
such as an unwrapped paragraph, is also its own chunk, so it is detected even if its neighbours differ.

Only hashes are shuffled for all lines. Text is compared only for chunks whose hashes all repeat.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.documents import id_sort_key, join_findings, row_key
from foldwise.llm.words import WHITESPACE_CHARS, WORD_PATTERN, let
from foldwise.operators.joins import lookup, unsalted_lookup
from foldwise.session import materialize, materialize_as_parquet, tidy

# Lines of up to this many words, such as headings or notices, are not deduplicated on their own.
SHORT_LINE_WORDS = 50


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def line_windows(lines: Column, hash_bits: int = 64) -> Column:
    """Return the 0-based line numbers and rolling hash of each pair of consecutive non-blank lines."""

    def build_windows(hashed_lines: Column) -> Column:
        def build_window(current: Column, index: Column) -> Column:
            previous = hashed_lines[index]
            rotated = F.shiftleft(previous.hash, 1).bitwiseOR(
                F.shiftrightunsigned(previous.hash, 63)
            )
            rolling_hash = F.shiftrightunsigned(
                rotated.bitwiseXOR(current.hash), 64 - hash_bits
            )
            line_numbers = previous.line.alias("upper"), current.line.alias("lower")
            return F.struct(*line_numbers, rolling_hash.alias("hash"))

        return F.transform(F.slice(hashed_lines, 2, F.size(hashed_lines)), build_window)

    def hash_line(line: Column, line_number: Column) -> Column:
        hashed_line = F.struct(
            line_number.alias("line"), F.xxhash64(line).alias("hash")
        )
        return F.when(line.rlike(WORD_PATTERN), hashed_line)

    return let(F.array_compact(F.transform(lines, hash_line)), build_windows)


def _long_line_windows(lines: Column, hash_bits: int, short_line_words: int) -> Column:
    """Return a single-line window for each line with more than ``short_line_words`` words."""
    long_line_pattern = (
        f"^(?:[{WHITESPACE_CHARS}]*+[^{WHITESPACE_CHARS}]++){{{short_line_words + 1}}}"
    )

    def build_window(line: Column, line_number: Column) -> Column:
        line_hash = F.shiftrightunsigned(F.xxhash64(line), 64 - hash_bits)
        window = F.struct(
            line_number.alias("upper"),
            line_number.alias("lower"),
            line_hash.alias("hash"),
        )
        return F.when(
            (F.octet_length(line) > 2 * short_line_words)
            & line.rlike(long_line_pattern),
            window,
        )

    return F.array_compact(F.transform(lines, build_window))


def _span(first: Column, last: Column) -> Column:
    n_lines = last["lower"] - first["upper"] + 1
    return F.struct(first["upper"].alias("first_line"), n_lines.alias("n_lines"))


def _is_adjacent(above: Column, below: Column) -> Column:
    return above["lower"].eqNullSafe(below["upper"])


def _is_always_adjacent(above: Column, below: Column) -> Column:
    """Check that one window ends where the other starts, in every occurrence of either."""
    return _is_adjacent(above, below) & above["ends"].eqNullSafe(below["starts"])


def chunk_spans(
    windows: Column, is_adjacent: Callable[[Column, Column], Column] = _is_adjacent
) -> Column:
    """Group ``line_windows`` into ordered chunks, each given as ``first_line`` and ``n_lines``."""

    def is_within_chunk(window: Column, index: Column) -> Column:
        above = F.get(windows, index - 1)
        below = F.get(windows, index + 1)
        is_interior = is_adjacent(above, window) & is_adjacent(window, below)
        return ~(is_interior & (window.hash < F.least(above.hash, below.hash)))

    def build_spans(chunk_windows: Column) -> Column:
        starts = F.filter(
            chunk_windows,
            lambda window, i: ~is_adjacent(F.get(chunk_windows, i - 1), window),
        )
        ends = F.filter(
            chunk_windows,
            lambda window, i: ~is_adjacent(window, F.get(chunk_windows, i + 1)),
        )
        return F.zip_with(starts, ends, _span)

    return let(F.filter(windows, is_within_chunk), build_spans)


def _all_spans(windows: Column) -> Column:
    """Return the spans of multi-line chunks, then those of long lines, which may overlap them."""
    line_pairs = F.filter(windows, lambda window: window["upper"] < window["lower"])
    long_lines = F.filter(windows, lambda window: window["upper"] == window["lower"])
    chunks = let(line_pairs, lambda pairs: chunk_spans(pairs, _is_always_adjacent))
    return F.concat(chunks, F.transform(long_lines, lambda line: _span(line, line)))


def _find_repeated_windows(windows: DataFrame) -> DataFrame:
    """Return windows with a repeated hash, plus checksums of all its start and end positions."""
    window = F.col("window")
    windows = windows.withColumn("hash", window["hash"])
    hash_stats = windows.groupBy("hash").agg(
        F.count("*").alias("count"),
        F.sum(F.hash("row", window["upper"])).alias("starts"),
        F.sum(F.hash("row", window["lower"])).alias("ends"),
    )
    repeated_hashes = materialize_as_parquet(
        hash_stats.where(F.col("count") > 1).drop("count")
    )
    with_checksums = window.withField("starts", F.col("starts")).withField(
        "ends", F.col("ends")
    )
    return lookup(windows, repeated_hashes, "hash", "inner").select(
        "row", with_checksums.alias("window")
    )


@tidy
def repeated_chunks(
    docs: DataFrame, hash_bits: int = 64, short_line_words: int = SHORT_LINE_WORDS
) -> DataFrame:
    """Return ``row, spans``: each document's chunks that are byte-identical to an earlier chunk.

    Chunks are ordered by document id (nulls last), then by position in the document. Texts with the
    same id are ordered by hash. Rows with the same id and text count as one document.
    Hash collisions may shift a chunk boundary, but never cause unique text to be removed.
    """

    def build_all_windows(lines: Column) -> Column:
        long_lines = _long_line_windows(lines, hash_bits, short_line_words)
        return F.concat(line_windows(lines, hash_bits), long_lines)

    def extract_chunks(lines: Column) -> Column:
        def with_content(span: Column) -> Column:
            content = F.array_join(
                F.slice(lines, span.first_line + 1, span.n_lines), "\n"
            )
            return F.struct(span.alias("span"), content.alias("content"))

        return F.transform("spans", with_content)

    def collect_per_document(df: DataFrame, col_name: str) -> DataFrame:
        return df.groupBy("row").agg(
            F.sort_array(F.collect_set(col_name)).alias(f"{col_name}s")
        )

    texts = docs.select("doc_id", "text")
    doc_windows = let(_split_lines(F.col("text")), build_all_windows)
    windows = materialize_as_parquet(
        texts.select(row_key(), F.explode(doc_windows).alias("window"))
    )
    candidates = collect_per_document(_find_repeated_windows(windows), "window")
    candidates = materialize_as_parquet(
        candidates.select("row", let(F.col("windows"), _all_spans).alias("spans"))
    )
    chunks = join_findings(texts, candidates, "inner").select(
        "row", F.inline(let(_split_lines(F.col("doc.text")), extract_chunks))
    )
    chunks = materialize(chunks, drop_shuffle_files=True)

    sort_key = id_sort_key(F.col("row.doc_id"), F.col("row"), F.col("span"))
    first_occurrences = chunks.groupBy("content").agg(F.min(sort_key).alias("first"))
    duplicates = chunks.select("row", "span").join(
        first_occurrences.select("first.row", "first.span"),
        ["row", "span"],
        "left_anti",
    )
    return materialize_as_parquet(collect_per_document(duplicates, "span"))


def remove_repeated_chunks(
    docs: DataFrame,
    hash_bits: int = 64,
    count: str | None = None,
    short_line_words: int = SHORT_LINE_WORDS,
) -> DataFrame:
    """Remove ``repeated_chunks`` from ``text``. ``count`` names a column for the removed line count.

    The first occurrence of every non-blank line is kept, as are lines of up to ``short_line_words``
    words that only repeat in isolation. No rows are dropped: a full duplicate gets an empty text.
    Null and empty texts are unchanged. Rows with the same id and text all get the same result.
    Other columns pass through, and empty input produces empty output.
    """

    def get_line_numbers(span: Column) -> Column:
        return F.sequence(span.first_line, span.first_line + span.n_lines - 1)

    spans = F.col("spans")
    removed_lines = F.array_distinct(F.flatten(F.transform(spans, get_line_numbers)))

    def remove_spans(lines: Column) -> Column:
        retained_lines = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(
            F.transform(retained_lines, lambda line_number: lines[line_number]), "\n"
        )

    text = F.col("doc.text")
    cleaned_text = F.when(spans.isNull(), text).otherwise(
        let(_split_lines(text), remove_spans)
    )
    doc = F.col("doc").withField("text", cleaned_text)
    if count:
        doc = doc.withField(count, F.coalesce(F.array_size(removed_lines), F.lit(0)))
    duplicates = repeated_chunks(docs, hash_bits, short_line_words)
    return join_findings(docs, duplicates, "left").select(F.inline(F.array(doc)))


@tidy
def uncut_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return ``doc_id, text`` of the ``originals`` that had lines removed to produce a row of ``docs``.

    A matching original has the same id as that row, a different text, and all of the row's lines.
    Null ids and ids with multiple distinct texts in ``docs`` never match. Other columns are not read.
    """
    digest = F.xxhash64("text").alias("digest")
    line_hashes = F.transform(
        _split_lines(F.col("text")), lambda line: F.xxhash64(line)
    )
    by_id = (
        docs.select("doc_id", digest, line_hashes.alias("lines"))
        .groupBy("doc_id")
        .agg(
            F.min(F.struct("digest", "lines")).alias("own"),
            F.max("digest").alias("last"),
        )
    )
    unambiguous = by_id.where(F.col("own.digest") == F.col("last")).select(
        "doc_id", "own.*"
    )
    original_digests = originals.select("doc_id", digest).distinct().hint("merge")
    changed = materialize_as_parquet(
        unambiguous.join(original_digests, ["doc_id", "digest"], "left_anti").drop(
            "digest"
        )
    )
    joined = unsalted_lookup(
        originals.select("doc_id", "text"), changed, "doc_id", "inner"
    )
    return materialize_as_parquet(
        joined.where(F.size(F.array_except("lines", line_hashes)) == 0).drop("lines")
    )
