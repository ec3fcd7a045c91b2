"""Source datasets for the predefined queries, each stored at ``<data_dir>/<name>.parquet``.

``title_files`` and ``rating_files``
    Archived CSV files, one per row: ``file_path``, ``landed_at`` and ``csv_text``.
``title_rows`` and ``rating_rows``
    Raw catalog and feed records, split into fields but not cleaned.
``title_updates``
    Later catalog updates; each row is a full listing.
``match_reviews``
    Ambiguous candidate matches between a listing and a feed record, most labeled manually.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmill.functions.names import quoted, sql_string

# When replaying incremental loads, rows arriving on or after this cutoff go to the second run.
SECOND_RUN_FROM = "2026-04-01"

_FILE_SCHEMA = "file_path string, landed_at timestamp_ntz, csv_text string"
_LISTING_SCHEMA = (
    "show_id string, show_type string, title string, director string, cast_list string, "
    "country string, date_added string, release_year string, rating string, duration string, "
    "listed_in string, description string, imdb_score string, imdb_votes string"
)
SCHEMAS = {
    "title_files": _FILE_SCHEMA,
    "rating_files": _FILE_SCHEMA,
    "title_rows": f"row_id bigint, {_LISTING_SCHEMA}, source_file string",
    "title_updates": (
        f"update_id bigint, {_LISTING_SCHEMA}, audio_languages string, source_file string, "
        "changed_at timestamp_ntz, landed_at timestamp_ntz"
    ),
    "rating_rows": (
        "record_id bigint, title string, release_year string, start_year string, "
        "imdb_rating string, rating string, average_rating string, num_votes string, "
        "votes string, runtime string, runtime_min string, certificate string, "
        "certification string, directors string, director string, director_person_id string, "
        "director_name string, source_file string, exported_at timestamp_ntz"
    ),
    "match_reviews": (
        "review_id bigint, catalog_title string, catalog_year string, catalog_director string, "
        "catalog_duration string, feed_title string, feed_year string, feed_director string, "
        "feed_runtime string, same_film boolean"
    ),
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a source dataset."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source dataset with its declared schema, without transformations."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def split_by_arrival(
    df: DataFrame, arrival_col: str, cutoff: str = SECOND_RUN_FROM
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that arrived before ``cutoff`` and the rest, including null times."""
    before_cutoff = f"{quoted(arrival_col)} < TIMESTAMP_NTZ {sql_string(cutoff)}"
    return df.filter(before_cutoff), df.filter(
        f"NOT {before_cutoff} OR {quoted(arrival_col)} IS NULL"
    )
