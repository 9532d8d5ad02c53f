"""Small test corpora. All words, labels and malformed rows are synthetic."""

import random
import re
from itertools import product

import duckdb
import pyarrow.parquet as pq

from foldwise.llm.documents import SCHEMAS
from foldwise.session import create_local_df
from foldwise.sources.tables import table_path

_SYLLABLES = {
    "ka": "ka ki ko ma mi mo na ni no ta",
    "ру": "ру ра ро ду да до зу за зо лу",
}
VOCABULARIES = {
    lang: ["".join(parts) for parts in product(syllables.split(), repeat=4)]
    for lang, syllables in _SYLLABLES.items()
}

# Extra columns whose names collide with the operators' output or temporary columns.
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "spans",
    "score",
    "size",
    "serial",
    "kept",
    "node",
    "label",
    "_salt",
]


def words(n, seed, lang="ka"):
    return random.Random(seed).choices(VOCABULARIES[lang], k=n)


def make_text(n, seed, lang="ka"):
    return " ".join(words(n, seed, lang))


def lines(n, seed):
    return [make_text(6, f"{seed}/{i}") for i in range(n)]


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


LONG_TEXT = "\n".join(make_text(100, f"long/{i}") for i in range(3000))


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("ka", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return create_local_df(spark, full_rows, SCHEMAS["documents"])


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'own {name}' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def edge_case_rows():
    """Return rows covering nulls, blank, non-word and very long texts, and duplicate IDs and rows."""
    return [
        (1, None, "ka", "web"),
        (2, "", None, "web"),
        (3, " \t\n\x0b\x0c\r", "ka", None),
        (4, "123 !? 456", "ka", "web"),
        (5, LONG_TEXT, "ka", "books"),
        (None, make_text(80, "unnamed"), "ka", None),
        (None, None, None, None),
        (6, make_text(80, "twice"), "ka", "web"),
        (6, make_text(80, "twice"), "ka", "web"),
        (7, make_text(80, "reused", "ру"), "ру", "web"),
        (7, make_text(80, "reused again"), None, "web"),
    ]


def read_rows(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def fetch_rows(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.execute(sql).fetchall()
