"""Load corpus tables and project documents into the columns that operators expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.names import quoted
from reelmill.sources.deliveries import dataset_path

ID_AND_TEXT = ("bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text")


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(dataset_path(data_dir, table_name))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(*ID_AND_TEXT)


def select_texts_with_row(docs: DataFrame) -> DataFrame:
    """Like :func:`select_texts`, with the original columns nested in ``row`` to avoid collisions."""
    return docs.selectExpr(*ID_AND_TEXT, "struct(*) AS row")


def original_columns(docs: DataFrame, **overrides: str) -> list[str]:
    """Build expressions that unpack ``row``, applying ``overrides`` to columns present in ``docs``."""
    return [
        (
            f"CAST({overrides[name]} AS {dtype}) AS {name}"
            if name in overrides
            else f"row.{quoted(name)}"
        )
        for name, dtype in docs.dtypes
    ]


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Apply :func:`select_texts` and deduplicate by ``doc_id``, keeping ``max(text)``.

    All rows with a null ID are kept. Text is shuffled only if duplicate IDs exist.
    """
    texts = select_texts(docs)
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    if not texts_with_id.groupBy("doc_id").count().filter("count > 1").count():
        return texts
    deduplicated = texts_with_id.groupBy("doc_id").agg(F.max("text").alias("text"))
    return deduplicated.unionByName(texts.filter("doc_id IS NULL"))
