"""Silver layer: clean both sources, cast their types and enforce their keys.

The titles table has one row per film and type. The ratings table has every record with a complete
film key, partitioned by file year. Columns not referenced by a rule pass through without affecting
the logic, and missing optional columns are added as typed nulls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, when

from reelmill.functions.names import name_key
from reelmill.functions.parsing import first_number, long_date, year_from_path
from reelmill.functions.text import first_of_list
from reelmill.operators.columns import (
    drop_internal_columns,
    ensure_columns,
    has_column,
    move_columns_to_front,
    merge_aliases,
    parse_numbers,
    get_existing_columns,
    trim_strings,
)
from reelmill.operators.dedupe import desc_nulls_last, deduplicate_by_key
from reelmill.operators.filters import filter_by_category, drop_missing_keys
from reelmill.plans import bronze
from reelmill.session import run_together
from reelmill.settings import DEFAULT_RULES, FILM_KEY, Rules
from reelmill.sources.input_files import RECORD_NUMBER, SOURCE_FILE
from reelmill.sources.merge import append_unseen, merge
from reelmill.warehouse import Warehouse

MOVIE = "Movie"
TITLE_KEY = DEFAULT_RULES.title_key
TITLE_NUMERIC_TYPES = {"releaseYear": "int", "imdbScore": "double", "imdbVotes": "int"}

# Columns reserved for pre-parsed records. File headers with these names have no special meaning.
RECORD_COLUMNS = {
    "rowId": "bigint",
    "updateId": "bigint",
    "recordId": "bigint",
    "changedAt": "timestamp_ntz",
    "landedAt": "timestamp_ntz",
    "exportedAt": "timestamp_ntz",
    "showType": "string",
    "castList": "string",
}
RECORD_ALIASES = {"type": ("showType",), "cast": ("castList",)}

# Table property set on silver ratings as long as a single stream has been its only writer.
SOLE_STREAM_PROPERTY = "reelmill.soleStream"

# Columns that rank duplicate listings, in priority order; higher values rank first.
LISTING_PREFERENCES = ("_hasDirector", "_addedOn", "_showNumber", "showId")

RATING_TYPES = {
    "title": "string",
    "releaseYear": "int",
    "imdbRating": "double",
    "imdbVotes": "int",
    "runtimeMinutes": "int",
    "ageCertification": "string",
    "primaryDirector": "string",
    "directorPersonId": "int",
    "directorName": "string",
}

TITLE_COLUMNS = (*bronze.TITLE_FIELDS, "primaryDirector", SOURCE_FILE)
RATING_COLUMNS = ("recordId", *RATING_TYPES, "fileYear", SOURCE_FILE)


def parse_titles(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean and cast catalog listings or change records without dropping rows.

    If the type column is missing, every row is treated as a movie. Missing film key columns are
    not added, so that the gold layer can reject the input.
    """
    titles = merge_aliases(_clean_source(raw, rules.title_aliases), RECORD_ALIASES)
    if not has_column(titles, "type"):
        titles = titles.withColumn("type", lit(MOVIE))
    optional_columns = {
        n: TITLE_NUMERIC_TYPES.get(n, "string")
        for n in TITLE_COLUMNS
        if n not in rules.film_key
    }
    titles = ensure_columns(
        parse_numbers(titles, TITLE_NUMERIC_TYPES), optional_columns
    )
    titles = titles.withColumn("primaryDirector", first_of_list("director"))
    return move_columns_to_front(titles, ("rowId", *TITLE_COLUMNS))


def with_preference_columns(titles: DataFrame) -> DataFrame:
    """Add the ranking helper columns in :data:`LISTING_PREFERENCES` to parsed listings."""
    return titles.withColumns(
        {
            "_hasDirector": expr("director IS NOT NULL"),
            "_addedOn": long_date("dateAdded"),
            "_showNumber": first_number("showId"),
        }
    )


def get_identity_columns(df: DataFrame, id_column: str) -> list[str]:
    """Return the available ID and file position columns, or else all non-internal columns."""
    lineage_columns = (
        [SOURCE_FILE, RECORD_NUMBER] if has_column(df, RECORD_NUMBER) else []
    )
    return (
        get_existing_columns(df, [id_column]) + lineage_columns
        or drop_internal_columns(df).columns
    )


def with_record_id(df: DataFrame, id_column: str) -> DataFrame:
    """Derive ``id_column`` from source file and record number, since file records have no ID."""
    if not has_column(df, RECORD_NUMBER):
        return df
    df = _rename_reserved_columns(df)
    record_id = struct(*get_identity_columns(df, id_column))
    return df.withColumn(id_column, record_id).drop(RECORD_NUMBER)


def current_listings(titles: DataFrame, keys: Sequence[str] = TITLE_KEY) -> DataFrame:
    """Return one parsed listing per key: the latest change, or else the preferred original.

    Changes are ordered by event time, not arrival time. The ordering is total, so applying it
    incrementally to each batch gives the same result as applying it once.
    """
    return deduplicate_listings(
        titles, keys, first=get_existing_columns(titles, ("changedAt", "updateId"))
    )


def get_latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change per key by ``changedAt`` (nulls are oldest), then ``updateId``."""
    return deduplicate_by_key(
        changes,
        keys,
        [desc_nulls_last("changedAt"), desc_nulls_last("updateId")],
        tie_break=[],
    )


def deduplicate_listings(
    titles: DataFrame, keys: Sequence[str], first: Sequence[str] = ()
) -> DataFrame:
    """Keep the listing per key with the highest ``first``, then :data:`LISTING_PREFERENCES`."""
    sort_columns = [*first, *LISTING_PREFERENCES]
    deduplicated = deduplicate_by_key(
        with_preference_columns(drop_missing_keys(titles, ["title"])),
        get_existing_columns(titles, keys),
        [desc_nulls_last(name) for name in sort_columns],
        tie_break=get_identity_columns(titles, "rowId"),
    )
    return deduplicated.drop(
        *(name for name in LISTING_PREFERENCES if name.startswith("_"))
    )


def clean_titles(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse and deduplicate raw listings, change records or a mix of both into silver titles."""
    return current_listings(parse_titles(raw, rules), rules.title_key)


def clean_movies(raw: DataFrame) -> DataFrame:
    """Like :func:`clean_titles`, but filter to movies first and partition by film key for joins."""
    return current_listings(
        filter_by_category(parse_titles(raw), "type", MOVIE), FILM_KEY
    )


def merge_rating_aliases(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Merge the aliases of each feed field into one cleaned string column."""
    return _clean_source(raw, rules.rating_aliases)


def parse_ratings(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Convert feed records to the silver schema without dropping rows."""
    numeric_types = {
        name: dtype for name, dtype in RATING_TYPES.items() if dtype != "string"
    }
    ratings = parse_numbers(merge_rating_aliases(raw, rules), numeric_types)
    default_types = dict.fromkeys(
        [*rules.rating_aliases, *rules.film_key, SOURCE_FILE], "string"
    )
    ratings = ensure_columns(ratings, default_types | RATING_TYPES)
    derived_columns = {
        "primaryDirector": first_of_list("primaryDirector"),
        "fileYear": year_from_path(SOURCE_FILE),
    }
    return move_columns_to_front(ratings.withColumns(derived_columns), RATING_COLUMNS)


def clean_ratings(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse raw ratings and drop records with an incomplete film key. Duplicates are kept."""
    return drop_missing_keys(parse_ratings(raw, rules), rules.film_key)


def build_titles(warehouse: Warehouse) -> None:
    """Rebuild silver titles from bronze, or incrementally merge unprocessed bronze runs."""
    source = warehouse.bronze_titles
    target = warehouse.silver_titles
    latest_run = bronze.get_last_run(source)
    if warehouse.adds_to(target):
        merge_titles(
            warehouse,
            bronze.filter_after_run(source.read(), bronze.get_last_loaded_run(target)),
        )
    else:
        target.replace(clean_titles(source.read(), warehouse.rules))
    bronze.mark_loaded(target, latest_run)


def build_ratings(warehouse: Warehouse) -> None:
    """Rebuild silver ratings from bronze, or incrementally append unprocessed bronze runs."""
    source = warehouse.bronze_ratings
    target = warehouse.silver_ratings
    latest_run = bronze.get_last_run(source)
    if warehouse.settings.incremental:
        append_ratings(
            warehouse,
            bronze.filter_after_run(source.read(), bronze.get_last_loaded_run(target)),
        )
    else:
        target.replace(clean_ratings(source.read(), warehouse.rules), "fileYear")
    bronze.mark_loaded(target, latest_run)


def run(warehouse: Warehouse) -> None:
    """Bring both silver tables up to date with bronze."""
    run_together(
        warehouse.spark,
        lambda: build_titles(warehouse),
        lambda: build_ratings(warehouse),
    )


def merge_titles(warehouse: Warehouse, raw: DataFrame) -> None:
    """Upsert raw listings or change records into silver titles. This is idempotent."""
    table = warehouse.silver_titles
    titles = parse_titles(raw, warehouse.rules)
    deduplicate = partial(current_listings, keys=table.keys)
    merge(table, titles, deduplicate, merge_schema=warehouse.settings.merge_schema)


def append_ratings(
    warehouse: Warehouse, raw: DataFrame, cleaned: DataFrame | None = None
) -> None:
    """Append cleaned, deduplicated records that are not already in silver ratings.

    Pass ``cleaned`` if the records have already been cleaned, to avoid reading ``raw`` again.
    """
    _clear_sole_stream_property(warehouse)
    if cleaned is None:
        cleaned = clean_ratings(raw, warehouse.rules)
    append_cleaned_ratings(warehouse, cleaned)


def append_cleaned_ratings(
    warehouse: Warehouse, ratings: DataFrame, *, clustered: bool = False
) -> None:
    """Like :func:`append_ratings`, for records already in the silver schema.

    Set ``clustered`` if they are partitioned by the columns from :func:`get_identity_columns`.
    """
    table = warehouse.silver_ratings
    merge_schema = warehouse.settings.merge_schema
    identity_columns = get_identity_columns(ratings, "recordId")
    append_unseen(
        table,
        ratings,
        identity_columns,
        "fileYear",
        clustered=clustered,
        merge_schema=merge_schema,
    )


def reload_rating_years(warehouse: Warehouse, years: Sequence[int]) -> None:
    """Overwrite only the given ``fileYear`` partitions of silver ratings from bronze."""
    ratings = clean_ratings(warehouse.bronze_ratings.read(), warehouse.rules)
    _clear_sole_stream_property(warehouse)
    warehouse.silver_ratings.replace_partitions(
        ratings.filter(col("fileYear").isin(*years)),
        years,
        merge_schema=warehouse.settings.merge_schema,
    )


def _clear_sole_stream_property(warehouse: Warehouse) -> None:
    table = warehouse.silver_ratings
    if table.exists() and table.properties().get(SOLE_STREAM_PROPERTY):
        table.set_properties({SOLE_STREAM_PROPERTY: ""})


def _clean_source(raw: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Trim strings and populate each aliased field only from its configured headers."""
    df = bronze.standardize(raw)
    if all(
        name.startswith("_") or name in ("rowId", "recordId") for name in df.columns
    ):
        # An empty input directory has no headers, so only lineage columns are present.
        df = ensure_columns(df, dict.fromkeys(FILM_KEY, "string"))
    alias_keys = {name_key(name) for names in aliases.values() for name in names}
    conflicting_columns = [
        name
        for name in get_existing_columns(df, aliases)
        if name_key(name) not in alias_keys
    ]
    if conflicting_columns:
        df = df.withColumns(
            {_as_sent_name(name): col(name) for name in conflicting_columns}
        ).drop(*conflicting_columns)
    df = _rename_reserved_columns(merge_aliases(trim_strings(df), aliases))
    if not has_column(df, "title"):
        raise ValueError(f"The source has no title column, only {df.columns}")
    return df


def _rename_reserved_columns(df: DataFrame) -> DataFrame:
    """Move :data:`RECORD_COLUMNS` values to ``<name>AsSent`` for rows with file lineage."""
    string_columns = {name.lower() for name, dtype in df.dtypes if dtype == "string"}
    conflicting_columns = [
        name for name in RECORD_COLUMNS if name.lower() in string_columns
    ]
    if not (conflicting_columns and has_column(df, RECORD_NUMBER)):
        return df
    is_from_file = isnotnull(RECORD_NUMBER)
    renamed_columns = {
        _as_sent_name(name): when(is_from_file, col(name))
        for name in conflicting_columns
    }
    reserved_columns = {
        name: when(~is_from_file, col(name)).try_cast(RECORD_COLUMNS[name])
        for name in conflicting_columns
    }
    return df.withColumns(renamed_columns | reserved_columns)


def _as_sent_name(name: str) -> str:
    return f"{name}AsSent"
