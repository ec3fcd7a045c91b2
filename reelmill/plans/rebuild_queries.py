"""Predefined pipeline runs over a directory of source datasets.

Each query that writes tables uses its own scratch warehouse and reads its results back by table
name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, posexplode, struct

from reelmill.functions.names import name_key_sql
from reelmill.operators.columns import ensure_columns, union_with_label
from reelmill.operators.filters import drop_missing_keys
from reelmill.plans import bronze, gold, jobs, reports, silver, views
from reelmill.plans.silver import FILM_KEY
from reelmill.session import run_together
from reelmill.settings import Rules
from reelmill.sources.deliveries import dataset_path, load
from reelmill.sources.input_files import SOURCE_FILE
from reelmill.sources.landing import land_files
from reelmill.sources.tables import Table
from reelmill.warehouse import Warehouse

RECENT_YEARS_FROM = 2020

# Rules for a deployment that keys films by title and prefers the feed's certifications and genres.
FEED_FIRST_RULES = Rules(
    film_key=["title"],
    rating_aliases={
        "imdbRating": ["rating", "imdbRating", "averageRating"],
        "listedIn": ["genres"],
    },
    preferences={
        "ageCertification": ["ratings.ageCertification", "titles.rating"],
        "listedIn": ["ratings.listedIn", "titles.listedIn"],
    },
)


def bronze_titles_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the catalog CSV files into bronze as strings, recording each row's source file."""
    input_dir = land_files(load(spark, data_dir, "title_files"))
    warehouse = Warehouse.scratch(spark, titles_input=input_dir)
    bronze.ingest_titles(warehouse)
    return _select_known_fields(warehouse.bronze_titles, bronze.TITLE_FIELDS)


def bronze_ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed's yearly directories into bronze, parsing each file with its own header."""
    warehouse = _create_bronze_ratings_warehouse(spark, data_dir)
    return _select_known_fields(warehouse.bronze_ratings, bronze.RATING_FIELDS)


def bronze_ratings_rebuild_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze ratings for recent years only and report column completeness."""
    warehouse = _create_bronze_ratings_warehouse(spark, data_dir)
    bronze.ingest_ratings(warehouse.with_settings(first_year=RECENT_YEARS_FROM))
    return (
        reports.compute_column_completeness(warehouse.bronze_ratings.read())
        .filter(~col("columnName").startswith("_"))
        .selectExpr(
            f"{name_key_sql('columnName')} AS columnKey", "rowCount", "filledRows"
        )
    )


def silver_titles_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver titles: cleaned, typed and deduplicated by title, year and type."""
    warehouse = Warehouse.scratch(spark)
    _build_silver_titles(warehouse, data_dir)
    return warehouse.silver_titles.read().select("rowId", *silver.TITLE_COLUMNS)


def silver_ratings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver ratings: records with a complete key, in one typed schema with the file year."""
    warehouse = Warehouse.scratch(spark)
    _build_silver_ratings(warehouse, data_dir)
    return warehouse.silver_ratings.read().select(*silver.RATING_COLUMNS)


def gold_movies_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both silver tables, then gold, enriching each movie from its best rating record."""
    warehouse = Warehouse.scratch(spark)
    run_together(
        spark,
        lambda: _build_silver_titles(warehouse, data_dir),
        lambda: _build_silver_ratings(warehouse, data_dir),
    )
    gold.run(warehouse)
    return warehouse.gold_movies.read().select(*gold.MOVIE_COLUMNS)


def report_titles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gold movies by release year."""
    return reports.run_report(
        _create_gold_warehouse(spark, data_dir), "titles_per_year"
    )


def report_top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 directors with the most gold movies."""
    return reports.run_report(_create_gold_warehouse(spark, data_dir), "top_directors")


def report_top_certifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most frequent age certifications among gold movies."""
    return reports.run_report(
        _create_gold_warehouse(spark, data_dir), "top_certifications"
    )


def full_rebuild_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, from CSV files to published reports, and return the gold movies."""
    warehouse = create_warehouse_with_files(spark, data_dir)
    jobs.run_all(warehouse)
    return warehouse.gold_movies.read().select(*gold.MOVIE_COLUMNS)


def rebuild_with_own_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline with a custom business key, aliases, preferences and table names."""
    warehouse = create_warehouse_with_files(spark, data_dir).with_settings(
        rules=FEED_FIRST_RULES,
        bronze_titles_table="catalog_raw",
        bronze_ratings_table="feed_raw",
        silver_titles_table="catalog_clean",
        silver_ratings_table="feed_clean",
    )
    jobs.run_all(warehouse)
    return warehouse.gold_movies.read().select(*gold.MOVIE_COLUMNS)


def setup_and_register_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register existing Parquet directories as bronze tables and report column completeness.

    The tables are also unregistered and registered again to simulate recovery from metastore loss.
    """
    warehouse = Warehouse.scratch(spark)
    tables = {
        "bronze_titles": warehouse.bronze_titles,
        "bronze_ratings": warehouse.bronze_ratings,
    }
    run_together(
        spark,
        lambda: load(spark, data_dir, "title_rows").write.parquet(
            warehouse.bronze_titles.folder
        ),
        lambda: load(spark, data_dir, "rating_rows").write.parquet(
            warehouse.bronze_ratings.folder
        ),
    )
    warehouse.setup()
    for table in tables.values():
        table.unregister()
    warehouse.setup()
    warehouse.setup()
    completeness = {
        role: reports.compute_column_completeness(table.read())
        for role, table in tables.items()
    }
    return union_with_label("tableName", completeness)


def layer_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five layer tables and return the titles from a preview of each."""
    warehouse = Warehouse.scratch(spark)
    bronze.ingest_source_records(
        warehouse,
        load(spark, data_dir, "title_rows"),
        load(spark, data_dir, "rating_rows"),
    )
    silver.run(warehouse)
    gold.run(warehouse)

    def enumerate_titles(preview: DataFrame) -> DataFrame:
        indexed_titles = preview.select(posexplode(collect_list(struct("title"))))
        return indexed_titles.selectExpr("pos + 1 AS previewNumber", "col.title")

    previews = reports.preview_layers(warehouse)
    return union_with_label(
        "tableName", {role: enumerate_titles(df) for role, df in previews.items()}
    )


def best_rating_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best rating record per title and year, including films not in the catalog."""
    return gold.select_best_ratings(views.ratings(spark, data_dir))


def best_listing_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing gold would select for each movie if all deliveries were appended."""
    listings = drop_missing_keys(
        silver.parse_titles(views.raw_listings(spark, data_dir)), ["title"]
    )
    return (
        gold.filter_movie_listings(listings)
        .groupBy(*FILM_KEY)
        .agg(
            F.max(struct(*gold.LISTING_RANK_COLUMNS)).alias("best"),
            count("*").alias("listings"),
        )
        .select(
            *FILM_KEY,
            "best.showId",
            "best.imdbRating",
            col("best._durationMinutes").alias("durationMinutes"),
            "listings",
        )
    )


def director_by_smallest_person_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the director with the smallest person ID across each film's rating records."""
    return gold.select_directors_by_person_id(views.ratings(spark, data_dir))


def create_warehouse_with_files(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create an empty scratch warehouse with both sources' archived files staged as input."""
    titles_dir, ratings_dir = run_together(
        spark,
        lambda: land_files(load(spark, data_dir, "title_files")),
        lambda: land_files(load(spark, data_dir, "rating_files")),
    )
    return Warehouse.scratch(spark, titles_input=titles_dir, ratings_input=ratings_dir)


def _select_known_fields(table: Table, fields: tuple[str, ...]) -> DataFrame:
    records = ensure_columns(table.read(), dict.fromkeys(fields, "string"))
    return records.selectExpr(*fields, SOURCE_FILE)


def _create_bronze_ratings_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    input_dir = land_files(load(spark, data_dir, "rating_files"))
    warehouse = Warehouse.scratch(spark, ratings_input=input_dir)
    bronze.ingest_ratings(warehouse)
    return warehouse


def _build_silver_titles(warehouse: Warehouse, data_dir: str) -> None:
    warehouse.bronze_titles.register(dataset_path(data_dir, "title_rows"))
    silver.build_titles(warehouse)


def _build_silver_ratings(warehouse: Warehouse, data_dir: str) -> None:
    warehouse.bronze_ratings.register(dataset_path(data_dir, "rating_rows"))
    silver.build_ratings(warehouse)


def _create_gold_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.gold_movies.replace(views.gold_movies(spark, data_dir))
    return warehouse
