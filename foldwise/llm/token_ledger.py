"""Token totals by source, language and tokenizer version, maintained incrementally from deltas.

The ledger stores a signed entry for every count that was added or retracted. A batch tokenizes
only its own texts: it retracts the current entries for its document ids, appends new ones, and
adds the deltas to the previous totals. Entries and totals are published atomically in one directory
named after the batch, so commits are idempotent. Only one writer is supported at a time.

Periodically, a batch also writes a snapshot of the current counts, sorted by document id. Later
batches read only from that snapshot onward, and skip row groups outside their own id range.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.documents import sanitized_text
from foldwise.llm.words import split_batches
from foldwise.operators.joins import unsalted_lookup
from foldwise.session import create_local_df, materialize_as_parquet, tidy
from foldwise.sources.outputs import exists, list_dir, publish_tables_atomically

# Pre-tokenization regex for byte-level BPE. Long whitespace runs are matched in fixed-size
# chunks, which produces the same splits but avoids a stack overflow in the regex engine.
PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{1024}(?=\s\s))*\s+(?!\S)|\s+"
)

GROUP_COLUMNS = ("source", "lang", "tokenizer")
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint"
)
_ENTRIES_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE vocabulary in ``.tiktoken`` format, serialized with the task closure."""

    name: str
    ranks: bytes = field(repr=False)
    pieces: str = PRETOKENIZE_PATTERN

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> Tokenizer:
        """Read ``<name>.tiktoken`` from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")
        return cls(name, path.read_bytes())

    @property
    def version(self) -> str:
        """The name plus a content hash, which keeps counts from different vocabularies separate."""
        return f"{self.name}@{hashlib.sha256(self.ranks + self.pieces.encode()).hexdigest()[:12]}"

    def encoding(self) -> tiktoken.Encoding:
        """Build the tiktoken encoding. Special tokens are treated as ordinary text."""
        lines = map(bytes.split, self.ranks.strip().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            self.name, pat_str=self.pieces, mergeable_ranks=ranks, special_tokens={}
        )


def count_tokens(docs: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Return one positive ledger entry per row and tokenizer, with the full text's token count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encodings = {}
        for batch in split_batches(batches):
            encodings = encodings or {tok.version: tok.encoding() for tok in tokenizers}
            keys = {name: batch[name] for name in ("doc_id", "source", "lang")}
            texts = batch["text"].to_pylist()
            for version, encoding in encodings.items():
                n_tokens = [
                    len(encoding.encode_to_numpy(t, disallowed_special=()))
                    for t in texts
                ]
                counts = {"n_documents": [1] * len(texts), "n_tokens": n_tokens}
                yield pa.record_batch(
                    keys | {"tokenizer": [version] * len(texts)} | counts
                )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), "source", "lang", sanitized_text()
    )
    return texts.mapInArrow(count_partition, _ENTRIES_SCHEMA)


def _net_totals(entries: DataFrame, *keys: str) -> DataFrame:
    """Sum signed entries by ``keys``, dropping groups whose net document count is zero."""
    sums = [F.sum(name).alias(name) for name in ("n_documents", "n_tokens")]
    return entries.groupBy(*keys).agg(*sums).where(F.col("n_documents") != 0)


@dataclass(frozen=True)
class TokenLedger:
    """A token ledger stored in ``folder``. New texts are counted with each of ``tokenizers``.

    A batch reads at most ``snapshot_every`` entry tables, regardless of the history's length.
    """

    spark: SparkSession
    folder: str
    tokenizers: Sequence[Tokenizer]
    snapshot_every: int = 16

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` per non-empty group, including null keys."""
        return self._read(
            [f"{name}/totals" for name in self._commits()[-1:]], _TOTALS_SCHEMA
        )

    def counts(self) -> DataFrame:
        """Return the current token count for each document and tokenizer."""
        return _net_totals(
            self._read(self._since_snapshot(), _ENTRIES_SCHEMA),
            "doc_id",
            *GROUP_COLUMNS,
        )

    @tidy
    def commit(
        self,
        batch_id: str,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return True, or return False if ``batch_id`` was already committed.

        ``upserts`` has ``doc_id, text, source, lang``: new ids are inserted, and existing ids get
        updated counts and groups. ``deletes`` has ``doc_id``; unknown ids are ignored, and an id in
        both is upserted. A null text counts as a document with zero tokens. Rows with duplicate ids
        in a batch are all counted, and are later replaced together. Rows with a null id are
        insert-only. Other columns are ignored, and an empty batch leaves the counts unchanged.
        """
        commits = self._commits()
        batch_hash = hashlib.sha256(batch_id.encode()).hexdigest()
        if any(name.endswith(batch_hash) for name in commits):
            return False
        recent_tables = self._since_snapshot()
        existing = self._read(recent_tables, _ENTRIES_SCHEMA)
        deltas = [create_local_df(self.spark, [], _ENTRIES_SCHEMA)]
        id_dfs = [df.select("doc_id") for df in (upserts, deletes) if df is not None]
        if commits and id_dfs:
            ids = materialize_as_parquet(
                reduce(DataFrame.unionByName, id_dfs).distinct()
            )
            in_range = F.col("doc_id").between(
                *ids.agg(F.min("doc_id"), F.max("doc_id")).first()
            )
            matched = unsalted_lookup(
                existing.where(in_range), ids, "doc_id", "left_semi"
            )
            negated = {name: -F.col(name) for name in ("n_documents", "n_tokens")}
            deltas.append(
                _net_totals(matched, "doc_id", *GROUP_COLUMNS).withColumns(negated)
            )
        if upserts is not None:
            deltas.append(count_tokens(upserts, self.tokenizers))

        entries = materialize_as_parquet(reduce(DataFrame.unionByName, deltas))
        totals = _net_totals(
            self.totals().unionByName(entries.drop("doc_id")), *GROUP_COLUMNS
        )
        tables = {"entries": entries, "totals": totals}
        if len(recent_tables) >= self.snapshot_every:
            tables["counts"] = _net_totals(
                existing.unionByName(entries), "doc_id", *GROUP_COLUMNS
            ).sort("doc_id")
        publish_tables_atomically(
            tables, f"{self.folder}/{len(commits):010d}-{batch_hash}"
        )
        return True

    def _commits(self) -> list[str]:
        names = list_dir(self.spark, self.folder)
        return [name for name in names if re.fullmatch(r"\d{10}-[0-9a-f]{64}", name)]

    def _since_snapshot(self) -> list[str]:
        """List the tables that sum to the current counts: the latest snapshot and later entries."""
        tables = []
        for name in reversed(self._commits()):
            if exists(self.spark, f"{self.folder}/{name}/counts"):
                return [*tables, f"{name}/counts"]
            tables.append(f"{name}/entries")
        return tables

    def _read(self, tables: Sequence[str], schema: str) -> DataFrame:
        if not tables:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{name}" for name in tables)
        )
