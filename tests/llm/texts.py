"""Test helpers for building synthetic text and corpus tables."""

import re
from collections.abc import Sequence
from itertools import product
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Null, empty, blank, a single word, Unicode text with spaces that are not word delimiters, and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "Word",
    "İß ǅ 日本語　😀 a b c",
    "a\x00b \x1c\x85 c\n\nc\n",
]

_SYLLABLES = "an be cor di el fa gun ho is ju ka lé mo ne or pi st tu".split()
_COMMON_WORDS = ["the", "of", "and", "to", "in", "is", "that", "for"]
_RARE_WORDS = ["".join(parts) for parts in product(_SYLLABLES, repeat=3)]


def generate_prose(rng: Random, n_words: int) -> str:
    """Generate a single line of random sentences totalling ``n_words`` words."""
    words = [
        rng.choice(_COMMON_WORDS if rng.random() < 0.3 else _RARE_WORDS)
        for _ in range(n_words)
    ]
    punctuated_words = [
        word + rng.choices(["", ",", "."], [86, 6, 8])[0] for word in words
    ]
    return re.sub(
        r"(?:^|\. )\w",
        lambda match: match[0].upper(),
        " ".join(punctuated_words).rstrip(",.") + ".",
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace only."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def make_documents_table(rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow documents table from ``(doc_id, text[, lang[, source]])`` rows, filling in missing columns."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in full_rows], DOCUMENTS_SCHEMA
    )


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Return the result of :func:`make_documents_table` as a Spark DataFrame."""
    return spark.createDataFrame(make_documents_table(rows))


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names collide with those a transformation uses internally."""
    return df.withColumns(
        {name: lit("extra") for name in ("row", "chunk", "count", *column_names)}
    )


def collect_as_dicts(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame to the driver as a list of dictionaries."""
    return df.toArrow().to_pylist()
