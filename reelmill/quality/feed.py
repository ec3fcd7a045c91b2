"""Quality checks on ratings feed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    struct,
    when,
)

from reelmill.functions.parsing import extract_folder_year, year_from_path
from reelmill.operators.ordered import compute_value_stats
from reelmill.plans import bronze, silver
from reelmill.plans.silver import FILM_KEY
from reelmill.sources.input_files import SOURCE_FILE


def file_lineage(raw: DataFrame) -> DataFrame:
    """Report each file's year, how it was derived, and its record and year mismatch counts."""
    # Wrap the path in a struct so it is not trimmed with the other string columns.
    with_path = bronze.standardize(raw).withColumn("stored", struct(SOURCE_FILE))
    record_counts = (
        silver.parse_ratings(with_path)
        .groupBy(col(f"stored.{SOURCE_FILE}").alias("sourceFile"), "releaseYear")
        .agg(count("*").alias("rows"), count_distinct("recordId").alias("ids"))
    )
    year_source = (
        when(isnotnull(extract_folder_year("sourceFile")), "folder")
        .when(isnotnull("fileYear"), "elsewhere")
        .otherwise("none")
    )
    return (
        record_counts.withColumn("fileYear", year_from_path("sourceFile"))
        .groupBy("sourceFile", "fileYear", year_source.alias("yearFrom"))
        .agg(
            F.sum("rows").alias("records"),
            F.sum("ids").alias("distinctRecords"),
            F.sum(expr("if(releaseYear <> fileYear, rows, 0)")).alias(
                "otherYearRecords"
            ),
        )
    )


def find_conflicting_ratings(ratings: DataFrame) -> DataFrame:
    """Return films with conflicting silver ratings, with the rating range and exact median."""
    records = ratings.select("recordId", *FILM_KEY, "imdbRating").distinct()
    return (
        compute_value_stats(records, FILM_KEY, "imdbRating")
        .toDF(
            *FILM_KEY,
            "records",
            "distinctRatings",
            "minRating",
            "maxRating",
            "medianRating",
        )
        .filter("distinctRatings > 1")
    )
