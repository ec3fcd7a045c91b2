"""Predefined data quality checks for a directory of source datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmill.operators.columns import union_with_label
from reelmill.plans import jobs, silver, views
from reelmill.plans.rebuild_queries import create_warehouse_with_files
from reelmill.plans.silver import FILM_KEY
from reelmill.quality import audit, conformance, feed, files, losses, profiles
from reelmill.session import materialize
from reelmill.settings import RATING_ALIASES
from reelmill.sources.csv_files import CsvFiles
from reelmill.sources.deliveries import load
from reelmill.warehouse import Warehouse

# Target type for each numeric column in the raw datasets.
NUMERIC_COLUMNS = {
    "title_rows": {"release_year": "int", "imdb_score": "double", "imdb_votes": "int"},
    "rating_rows": {
        "release_year": "int",
        "start_year": "int",
        "imdb_rating": "double",
        "rating": "double",
        "average_rating": "double",
        "num_votes": "int",
        "votes": "int",
        "runtime": "int",
        "runtime_min": "int",
        "director_person_id": "int",
    },
}


def header_names_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw header name in both sources to its standardized name and target field."""
    title_files = CsvFiles.from_archive(load(spark, data_dir, "title_files"))
    rating_files = CsvFiles.from_archive(load(spark, data_dir, "rating_files"))
    spellings_by_source = {
        "titles": files.summarize_header_spellings(title_files, aliases={}),
        "ratings": files.summarize_header_spellings(rating_files, RATING_ALIASES),
    }
    return union_with_label("source", spellings_by_source)


def csv_malformed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV records that a load would silently pad, truncate or accept."""
    malformed_by_source = {
        "titles": files.find_malformed_records(
            _load_csv_files(spark, data_dir, "title_files")
        ),
        "ratings": files.find_malformed_records(
            _load_csv_files(spark, data_dir, "rating_files")
        ),
    }
    table = Warehouse.scratch(spark).table("bronze", "malformed_records")
    table.replace(union_with_label("source", malformed_by_source))
    return table.read().drop("fields", "header")


def header_layout_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feed's header layouts over time to track schema drift."""
    return files.summarize_header_layouts(
        _load_csv_files(spark, data_dir, "rating_files")
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rating files that were redelivered under another name and would be loaded twice."""
    return files.find_redelivered_files(load(spark, data_dir, "rating_files"))


def ratings_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rating file's year and how many of its records belong to a different year."""
    return feed.file_lineage(load(spark, data_dir, "rating_rows"))


def missing_key_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that silver drops for a missing key, with the rejection reason."""
    titles_df = losses.rejected_titles(load(spark, data_dir, "title_rows"))
    ratings_df = losses.rejected_ratings(load(spark, data_dir, "rating_rows"))
    table = Warehouse.scratch(spark).table("silver", "rejected_rows")
    table.replace(titles_df.unionByName(ratings_df, allowMissingColumns=True))
    return table.read().drop("rawTitle", "rawRating")


def number_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values lost when casting each numeric source column, by cause."""
    audits = {
        name: profiles.audit_numeric_casts(load(spark, data_dir, name), column_types)
        for name, column_types in NUMERIC_COLUMNS.items()
    }
    return union_with_label("tableName", audits)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column in both raw sources."""
    datasets = ("title_rows", "rating_rows")
    profile_dfs = {
        name: profiles.text_profile(load(spark, data_dir, name)) for name in datasets
    }
    return union_with_label("tableName", profile_dfs)


def layer_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts from raw to gold; each source's outcomes sum to its raw row count."""
    ratings_df = silver.parse_ratings(load(spark, data_dir, "rating_rows"))
    return losses.row_fates(views.listings(spark, data_dir), ratings_df)


def file_record_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the CSV files and reconcile their record counts."""
    warehouse = create_warehouse_with_files(spark, data_dir)
    jobs.run_all(warehouse)
    audit.run(warehouse, ["row_fates"])
    return audit.get_findings_table(warehouse, "row_fates").read()


def duplicate_listings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each duplicate listing was dropped and which listing was kept instead."""
    return losses.discarded_listings(views.listings(spark, data_dir))


def rating_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films with conflicting ratings and compare the highest (used in gold) to the median."""
    return feed.find_conflicting_ratings(views.ratings(spark, data_dir))


def gold_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid values in gold, raising unless each catalog movie appears exactly once."""
    numeric_cols = ("imdbRating", "imdbVotes", "runtimeMinutes")
    movies_df = views.gold_movies(spark, data_dir, numeric_cols)
    movies_df = materialize(movies_df.select(*FILM_KEY, "dateAdded", *numeric_cols))
    conformance.validate_gold_keys(movies_df, views.movie_keys(spark, data_dir))
    return conformance.value_violations(movies_df)


def match_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per year that match a rating, and those unmatched only because of the year."""
    movies_df = views.movie_keys(spark, data_dir)
    return conformance.compute_coverage_by_year(
        movies_df, views.ratings(spark, data_dir)
    )


def gold_field_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which source supplied each enriched column of each gold movie."""
    movies_df = views.catalog_movies(spark, data_dir)
    return conformance.field_provenance(movies_df, views.ratings(spark, data_dir))


def source_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicts between the catalog and the feed on director, certification or runtime."""
    movies_df = views.catalog_movies(spark, data_dir)
    return conformance.find_source_conflicts(movies_df, views.ratings(spark, data_dir))


def _load_csv_files(spark: SparkSession, data_dir: str, dataset_name: str) -> CsvFiles:
    archive_df = load(spark, data_dir, dataset_name)
    return CsvFiles.from_archive(archive_df.filter(col("file_path").endswith(".csv")))
