"""Recipes for reading files and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from reelmill.functions.parsing import year_from_path
from reelmill.operators.columns import ensure_columns
from reelmill.plans import bronze, jobs, reports, views
from reelmill.plans.rebuild_queries import create_warehouse_with_files
from reelmill.plans.silver import FILM_KEY
from reelmill.settings import FEED_YEARS, Settings
from reelmill.sources.csv_files import RECORD_NUMBER, CsvFiles
from reelmill.sources.deliveries import dataset_path, load
from reelmill.sources.input_files import SOURCE_FILE, InputFiles
from reelmill.sources.landing import land_files
from reelmill.warehouse import Warehouse

MOVIES_PER_DECADE_SQL = """
    SELECT int(floor(releaseYear / 10)) * 10L AS decade, count(*) AS movies,
           count(DISTINCT director) AS directors
    FROM movies
    GROUP BY ALL
"""


def catalog_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read catalog CSV records, handling commas, quotes and line breaks in quoted fields."""
    return _read_archived_records(
        load(spark, data_dir, "title_files"), bronze.TITLE_FIELDS
    )


def feed_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all feed files into one DataFrame, regardless of directory or header layout."""
    return _read_archived_records(
        load(spark, data_dir, "rating_files"), bronze.RATING_FIELDS
    )


def records_per_year_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-empty files and records for each year directory in the default range."""
    landing_dir = land_files(load(spark, data_dir, "rating_files"))
    files = InputFiles.yearly(spark, landing_dir, Settings.ratings_folder, FEED_YEARS)
    return (
        CsvFiles.in_folder(files.root, files.paths())
        .headers()
        .groupBy(year_from_path(SOURCE_FILE).alias("fileYear"))
        .agg(count("*").alias("files"), F.sum("records").alias("records"))
    )


def records_per_catalog_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per source file in the catalog's input directory."""
    files = InputFiles.everything(
        spark, land_files(load(spark, data_dir, "title_files"))
    )
    records_df = CsvFiles.in_folder(files.root, files.paths()).records()
    return records_df.groupBy(SOURCE_FILE).agg(count("*").alias("records"))


def registered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the catalog updates as an external table and read it by name."""
    table = Warehouse.scratch(spark).table("bronze", "title_changes")
    table.register(dataset_path(data_dir, "title_updates"))
    return table.read()


def movies_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies and directors per decade with ad hoc SQL on the gold movies view."""
    return reports.query_movies(
        views.gold_movies(spark, data_dir, ["director"]), MOVIES_PER_DECADE_SQL
    )


def first_gold_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first 25 gold movies, ordered by title and year."""
    return (
        views.gold_movies(spark, data_dir)
        .orderBy(*FILM_KEY)
        .limit(reports.GOLD_PREVIEW_ROWS)
    )


def published_titles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the CSV files and return the published titles-per-year table."""
    warehouse = create_warehouse_with_files(spark, data_dir)
    jobs.run_all(warehouse)
    return warehouse.table("gold", "titles_per_year").read().orderBy("releaseYear")


def _read_archived_records(archive_df: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    records_df = CsvFiles.from_archive(archive_df).table(fields)
    records_df = ensure_columns(records_df, dict.fromkeys(fields, "string"))
    return records_df.select(*fields, SOURCE_FILE, RECORD_NUMBER)
