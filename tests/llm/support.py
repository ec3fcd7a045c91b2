"""Helpers for building small test corpora. All text here is synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

# Names that the operators use for their output and temporary columns.
CLASHING_COLUMNS = (
    "row",
    "hash",
    "digest",
    "size",
    "shard",
    "slot",
    "block",
    "ids",
    "node",
    "count",
    "spans",
    "kept",
    "keep_id",
    "owner",
    "place",
    "changed",
    "line",
    "component_id",
    "toxic",
    "_salt",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "  two  spaces,\ttab \r\nand   more   ",
    "It's 12,345 O'Clock!'s DON'T 'LL x'y",
    "naïve Ünïcödé ΣΊΣΥΦΟΣ İstanbul J̌ é ß ﬁ Привет мир",
    "日本語のテキスト。 かな 😀 👩‍💻 \U0002a6d6",
    "no break   wide　 \u0085 \x1c \x00 end",
    "a<|endoftext|>b  <|startoftext|> <|ENDOFTEXT|> <s></s> <unk> <0x41>",
    "a" * 1500 + " " * 40 + "-" * 70,
)


def make_documents(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    docs_df = create_df(spark, "doc_id long, text string", *rows)
    return docs_df.selectExpr(
        "*", *(f"'own {name}' AS `{name}`" for name in CLASHING_COLUMNS)
    )


def make_random_text(num_words: int, seed: int) -> str:
    """Generate a text of random words. Different seeds produce almost no overlap."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    positions = random.Random(seed).sample(range(len(words)), num_replacements)
    for pos, word in zip(
        positions, make_random_text(num_replacements, seed + 10**6).split()
    ):
        words[pos] = word
    return " ".join(words)


def read_parquet_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without using Spark."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))
