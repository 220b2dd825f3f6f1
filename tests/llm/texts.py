"""Synthetic documents and text helpers for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use themselves, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = "score kept label bytes spans row digest group hub start length ids count fold locator _route".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "two words",
    "a b c d e",
    "\x00\x00 \x1c nul and separator, no\u00a0break, wide\u3000space",
    "Ünï ΟΔΟΣ İstanbul e\u0301 漢字かな 👩‍👩‍👧 ٣٤",
    "x" * 5000,
    "la " * 400,
    "line\nline\n\n \n \nline\r\nline",
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate ``num_words`` random words, 12 per line."""
    rng = random.Random(seed)
    digit_to_letter = str.maketrans("0123456789", "aeinorstlu")
    tokens = (
        str(100 + rng.randrange(vocabulary)).translate(digit_to_letter)
        for _ in range(num_words)
    )
    return "".join(
        token + (" " if position % 12 else "\n")
        for position, token in enumerate(tokens, 1)
    ).strip()


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, tokens = random.Random(seed), words(text)
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{rng.randrange(3)}"
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def table(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a ``doc_id, text`` DataFrame with extra columns that test operators for name collisions."""
    docs_df = spark.createDataFrame(list(rows), "doc_id long, text string")
    return docs_df.withColumns(
        {
            name: lit(None if len(name) % 2 else name).cast("string")
            for name in CONFLICTING_COLUMN_NAMES
        }
    )


def read_sample_texts(data_dir: str) -> list[str]:
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))
