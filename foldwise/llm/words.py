"""Word tokenization helpers, as Spark column expressions and as array operations for UDFs.

A word is a sequence of characters other than ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.operators.batches import splitmix64

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
# Scripts that are written without spaces between words.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)

_MAX_BATCH_BYTES = 2 << 20
_MAX_BATCH_ROWS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often ``body`` uses it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def split_words(text: Column) -> Column:
    """Split a text column into words. Null produces an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def count_words(text: Column) -> Column:
    """Count the words in a text column. Null counts as 0."""
    return F.size(split_words(text)).cast("bigint")


def split_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = _MAX_BATCH_BYTES,
    max_rows: int = _MAX_BATCH_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split batches by text size and row count to bound a task's memory use.

    A row larger than ``max_bytes`` is yielded as its own batch.
    """
    for batch in batches:
        text_columns = (
            c for c in batch.columns if c.type in (pa.string(), pa.large_string())
        )
        offsets = sizes_to_offsets(
            sum(pc.binary_length(c).fill_null(0).to_numpy() for c in text_columns)
        )
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            num_rows = int(np.clip(rows_within_limit, 1, max_rows))
            yield batch.slice(start, num_rows)
            start += num_rows


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, **batch_limits: int
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to texts in chunks from ``split_batches``."""

    def apply(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], **batch_limits)
        return pa.concat_arrays([func(batch["text"]) for batch in batches])

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_sizes(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand segment sizes into each element's segment index and position within that segment."""
    segment_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_indices,
        np.arange(len(segment_indices)) - sizes_to_offsets(sizes)[segment_indices],
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an ``array<bigint>`` column from flat 64-bit hashes and their segment offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int64))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def rolling_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``n`` hashes."""
    num_windows = max(len(hashes) - n + 1, 0)
    combined = hashes[:num_windows]
    for step in range(1, n):
        combined = splitmix64(combined) ^ hashes[step : step + num_windows]
    return combined


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of multiple texts, flattened and dictionary-encoded.

    String operations run once per distinct word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace. The texts must not be null."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        offsets = sizes_to_offsets(word_lists.value_lengths().to_numpy())
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets).respelled(
            encoded.dictionary
        )

    @classmethod
    def split_any_script(cls, texts: pa.Array) -> TokenizedTexts:
        """Like ``split``, but treat each character of an unspaced script as a separate word."""
        words = cls.split(texts)
        if not pc.any(
            pc.match_substring_regex(words.vocabulary, UNSPACED_SCRIPT_PATTERN)
        ).as_py():
            return words
        return cls.split(
            pc.replace_substring_regex(texts, UNSPACED_SCRIPT_PATTERN, r" \0 ")
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def respelled(self, vocabulary: pa.Array) -> TokenizedTexts:
        """Return a copy that uses ``vocabulary``, dropping words that map to an empty string."""
        non_empty = (pc.binary_length(vocabulary).to_numpy() > 0)[self.codes]
        return TokenizedTexts(
            vocabulary, self.codes[non_empty], sizes_to_offsets(non_empty)[self.offsets]
        )

    def lower(self) -> TokenizedTexts:
        """Return a copy with all words lowercased."""
        return TokenizedTexts(pc.utf8_lower(self.vocabulary), self.codes, self.offsets)

    def bare(self) -> TokenizedTexts:
        """Return a copy with words lowercased and stripped to letters, marks and digits."""
        normalized = pc.replace_substring_regex(
            self.lower().vocabulary, r"[^\pL\pM\pN]+", ""
        )
        return self.respelled(normalized)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]
