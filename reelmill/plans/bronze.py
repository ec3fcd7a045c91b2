"""Bronze layer: raw source values with standardized column names and lineage metadata.

Each load is a numbered run written atomically to its own partition. It never rewrites earlier
rows, so the next layer can read only unprocessed runs. A file index for each table tracks the
files ingested by every run, including files with no records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelmill.operators.columns import (
    drop_internal_columns,
    ensure_columns,
    has_column,
    rename_if_absent,
    standardize_names,
)
from reelmill.session import materialize, release_materialized, run_together
from reelmill.settings import WriteMode
from reelmill.sources.csv_files import CsvFiles
from reelmill.sources.input_files import SOURCE_FILE, InputFiles
from reelmill.sources.tables import Table
from reelmill.warehouse import Warehouse

RUN_NUMBER = "_runNumber"
_LOADED_RUN_PROPERTY = "reelmill.bronzeRun"

# Expected fields for each source. Additional fields are also stored.
TITLE_FIELDS = (
    "showId",
    "type",
    "title",
    "director",
    "cast",
    "country",
    "dateAdded",
    "releaseYear",
    "rating",
    "duration",
    "listedIn",
    "description",
    "imdbScore",
    "imdbVotes",
)
RATING_FIELDS = (
    "title",
    "year",
    "releaseYear",
    "startYear",
    "imdbRating",
    "rating",
    "averageRating",
    "imdbVotes",
    "numVotes",
    "votes",
    "runtimeMinutes",
    "runtime",
    "runtimeMin",
    "ageCertification",
    "certificate",
    "certification",
    "directors",
    "director",
    "directorPersonId",
    "directorName",
    "genres",
    "plotOutline",
)


def standardize(rows: DataFrame) -> DataFrame:
    """Rename the columns of parsed records to the bronze naming convention."""
    return rename_if_absent(standardize_names(rows), "sourceFile", SOURCE_FILE)


def rating_files(warehouse: Warehouse) -> InputFiles:
    """Return the ratings feed's input files for the configured years."""
    settings = warehouse.settings
    return InputFiles.yearly(
        warehouse.spark, settings.ratings_input, settings.ratings_folder, settings.years
    )


def ingest_titles(warehouse: Warehouse) -> None:
    """Load the catalog's CSV files; an incremental run loads only new paths."""
    files = InputFiles.everything(warehouse.spark, warehouse.settings.titles_input)
    _ingest(warehouse, warehouse.bronze_titles, files, TITLE_FIELDS)


def ingest_ratings(warehouse: Warehouse) -> None:
    """Load the ratings feed's yearly folders; an incremental run loads only new paths."""
    _ingest(warehouse, warehouse.bronze_ratings, rating_files(warehouse), RATING_FIELDS)


def run(warehouse: Warehouse) -> None:
    """Load both sources from their input folders."""
    run_together(
        warehouse.spark,
        lambda: ingest_titles(warehouse),
        lambda: ingest_ratings(warehouse),
    )


def ingest_new_files(
    warehouse: Warehouse,
    table: Table,
    files: InputFiles,
    paths: DataFrame,
    fields: Sequence[str],
) -> None:
    """Append the files in ``paths`` that ``table`` has not yet ingested, as a single run.

    Idempotent: no run is created if there are no new files.
    """
    if table.restore():
        paths = paths.join(
            _get_loaded_files(warehouse, table), SOURCE_FILE, "left_anti"
        )
        fields = [*fields, *drop_internal_columns(table.read()).columns]
    paths = materialize(paths)
    if not paths.isEmpty():
        incremental_warehouse = warehouse.with_settings(
            write_mode=WriteMode.INCREMENTAL
        )
        _load(incremental_warehouse, table, files, paths, fields)
    release_materialized(paths)


def store(warehouse: Warehouse, table: Table, rows: DataFrame) -> None:
    """Write records as the table's next run. Run numbers keep increasing across rebuilds."""
    run_number = get_last_run(table) + 1
    merge_schema = warehouse.settings.merge_schema
    rows = standardize(rows).withColumn(RUN_NUMBER, lit(run_number))
    if not warehouse.adds_to(table):
        table.replace(rows, RUN_NUMBER, always=[run_number])
    elif run_number > 1:
        table.replace_partitions(rows, [run_number], merge_schema=merge_schema)
    else:
        # Tables written by external tools have no run partitions.
        table.append(rows.drop(RUN_NUMBER), merge_schema=merge_schema)


def ingest_source_records(
    warehouse: Warehouse, titles: DataFrame, ratings: DataFrame
) -> None:
    """Load both sources from DataFrames instead of files."""
    run_together(
        warehouse.spark,
        lambda: store(warehouse, warehouse.bronze_titles, titles),
        lambda: store(warehouse, warehouse.bronze_ratings, ratings),
    )


def get_last_run(table: Table) -> int:
    """Return a bronze table's latest run number, or 0 if it has no run partitions."""
    return max(_list_runs(table), default=0)


def filter_after_run(rows: DataFrame, run_number: int) -> DataFrame:
    """Return rows loaded after ``run_number``, plus rows with no run number."""
    if not run_number or not has_column(rows, RUN_NUMBER):
        return rows
    return rows.filter(f"{RUN_NUMBER} > {run_number:d} OR {RUN_NUMBER} IS NULL")


def get_last_loaded_run(downstream_table: Table) -> int:
    """Return the last bronze run loaded into a downstream table, or 0 if unknown."""
    return (
        int(downstream_table.properties().get(_LOADED_RUN_PROPERTY, 0))
        if downstream_table.restore()
        else 0
    )


def mark_loaded(downstream_table: Table, run_number: int) -> None:
    """Record ``run_number`` as the high-water mark of bronze runs loaded into a table.

    This is only an optimization: if the mark is lost, the runs are reprocessed idempotently.
    """
    downstream_table.set_properties({_LOADED_RUN_PROPERTY: run_number})


def _list_runs(table: Table) -> list[int]:
    if not table.restore() or table.partition_column() != RUN_NUMBER:
        return []
    return [run_number for run_number in table.partitions() if run_number]


def _ingest(
    warehouse: Warehouse, table: Table, files: InputFiles, fields: Sequence[str]
) -> None:
    paths = files.paths()
    if warehouse.adds_to(table):
        ingest_new_files(warehouse, table, files, paths, fields)
    else:
        _load(warehouse, table, files, paths, fields)
    release_materialized(paths)


def _load(
    warehouse: Warehouse,
    table: Table,
    files: InputFiles,
    paths: DataFrame,
    fields: Sequence[str],
) -> None:
    records = CsvFiles.in_folder(files.root, paths).table(
        fields, warehouse.settings.max_columns
    )
    index = _file_index(warehouse, table)
    is_incremental = warehouse.adds_to(table)
    store(warehouse, table, records)
    if run_number := get_last_run(table):
        loaded_files = paths.withColumn(RUN_NUMBER, lit(run_number))
        if is_incremental and index.restore():
            index.replace_partitions(loaded_files, [run_number])
        else:
            index.replace(loaded_files, RUN_NUMBER, always=[run_number])


def _file_index(warehouse: Warehouse, table: Table) -> Table:
    return warehouse.table("bronze", f"{table.table}_file_index")


def _get_loaded_files(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return ingested file paths, scanning the table only for runs missing from the index."""
    runs = _list_runs(table)
    index = _file_index(warehouse, table)
    stored = ensure_columns(table.read(), {SOURCE_FILE: "string"})
    if not (runs and index.restore()):
        return stored.select(SOURCE_FILE).distinct()
    unindexed = stored.filter(
        col(RUN_NUMBER).isin(sorted({*runs} - {*_list_runs(index)}))
    )
    indexed = filter_after_run(index.read(), min(runs) - 1)
    return indexed.select(SOURCE_FILE).union(unindexed.select(SOURCE_FILE).distinct())
