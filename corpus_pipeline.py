"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the corpus table directory.
All stages except the last preserve the input columns, regardless of their names. Every stage
processes text without truncation, treats null text as empty, and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmill.llm.corpus import load
from reelmill.llm.exact_dedup import drop_exact_duplicates
from reelmill.llm.jaccard_join import drop_near_duplicates
from reelmill.llm.pii import redact_pii, train_pii_model
from reelmill.llm.queries import (
    TOXICITY_THRESHOLD,
    train_toxicity_chain,
    training_pieces,
)
from reelmill.llm.runtime import store
from reelmill.llm.toxicity import drop_toxic
from reelmill.session import release_materialized


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the ``labels`` table.

    Each row is classified independently of its id. If there are no labels, all rows are kept.
    """
    chain = train_toxicity_chain(docs, load(spark, data_dir, "labels"))
    return drop_toxic(docs, chain, reject=["toxic"], threshold=TOXICITY_THRESHOLD)


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id.

    Repeated rows collapse to one. A row with a null id is kept only if no duplicate has an id.
    """
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Texts are linked into a cluster when they share 75% of their 5-word shingles. Rows with no
    words or a null id are kept, and rows with the same id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with tags. All rows are kept, including those with null or duplicate ids."""
    return redact_pii(docs, train_pii_model(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning each piece of each sequence with its ids.

    Rows with null or duplicate ids are included. Empty text produces only the end token id.
    """
    return training_pieces(docs)


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet and released once the next stage completes.
    """
    docs = load(spark, data_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        previous = docs
        docs = store(stage(spark, docs, data_dir))
        release_materialized(previous)
    return docs
