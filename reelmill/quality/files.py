"""Quality checks on source CSV files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    lit,
    min_by,
    octet_length,
    rlike,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from reelmill.functions.names import name_key_sql, standard_name_column
from reelmill.operators.joins import lookup_join
from reelmill.session import materialize
from reelmill.sources.csv_files import CsvFiles
from reelmill.sources.input_files import RECORD_NUMBER, SOURCE_FILE


def summarize_header_spellings(
    files: CsvFiles, aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each header spelling with its standardized name, canonical field and file count."""
    spellings = (
        files.headers()
        .select(explode_outer(array_distinct("header")).alias("rawHeader"))
        .filter("rawHeader <> ''")
        .groupBy("rawHeader")
        .agg(count("*").alias("files"))
        .withColumn("standardName", standard_name_column("rawHeader"))
    )
    alias_matches = [
        when(rlike("standardName", lit(f"(?i)^({'|'.join([field, *names])})$")), field)
        for field, names in aliases.items()
    ]
    canonical_name = coalesce(*alias_matches, "standardName").alias("canonicalName")
    return spellings.select("rawHeader", "standardName", canonical_name, "files")


def find_malformed_records(files: CsvFiles) -> DataFrame:
    """Return records that have the wrong field count or repeat the header, with their fields."""
    reason = (
        when(expr("size(fields) < size(header)"), "short")
        .when(expr("size(fields) > size(header)"), "long")
        .when(expr("fields = header"), "repeated_header")
    )
    # The explode blocks predicate pushdown, which would re-parse the record for each reference.
    return (
        files.records()
        .select(
            col(SOURCE_FILE).alias("filePath"),
            col(RECORD_NUMBER).alias("recordNumber"),
            explode_outer(array(reason)).alias("reason"),
            size("fields").alias("fieldCount"),
            size("header").alias("headerCount"),
            "fields",
            "header",
        )
        .filter("reason IS NOT NULL")
    )


def summarize_header_layouts(files: CsvFiles) -> DataFrame:
    """Report archived file counts, record counts and landing time range per header layout."""
    return (
        files.headers()
        .groupBy(
            expr(
                f"array_join(transform(header, name -> {name_key_sql('name')}), ',') AS layout"
            ),
            coalesce(array_size("header"), lit(0)).alias("columnCount"),
        )
        .agg(
            count("*").alias("files"),
            F.sum("records").alias("records"),
            F.min("landed_at").alias("firstLandedAt"),
            F.max("landed_at").alias("lastLandedAt"),
        )
    )


def find_redelivered_files(archive: DataFrame) -> DataFrame:
    """Find archived files that duplicate the content of an earlier file at a different path.

    File contents are read once and compared by SHA-256, so only digests are shuffled.
    """
    digests = materialize(
        archive.filter("csv_text <> ''").select(
            col("file_path").alias("filePath"),
            "landed_at",
            unhex(sha2("csv_text", 256)).alias("digest"),
            octet_length("csv_text").cast("long").alias("sizeBytes"),
        )
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            min_by("filePath", struct("landed_at", "filePath")).alias("originalPath"),
            count("*").alias("setSize"),
        )
        .filter("setSize > 1")
    )
    return (
        lookup_join(digests, originals, ["digest"], "inner")
        .filter("filePath <> originalPath")
        .select("filePath", "originalPath", "sizeBytes", "setSize")
    )
