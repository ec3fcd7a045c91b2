"""Jobs that span several layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelmill.plans import bronze, gold, reports, silver
from reelmill.session import run_together, working_storage
from reelmill.settings import WriteMode
from reelmill.sources.merge import with_arrival_number
from reelmill.warehouse import Warehouse


def run_all(warehouse: Warehouse) -> None:
    """Run the bronze, silver and gold layers for both sources, then publish the reports."""
    warehouse.setup()
    for run_layer in (bronze.run, silver.run, gold.run, reports.publish):
        with working_storage(warehouse.spark):
            run_layer(warehouse)


def resume(warehouse: Warehouse) -> list[str]:
    """Resume a rebuild that was interrupted after bronze, using only the stored tables.

    A table is rebuilt if it is missing or older than any of its upstream tables. Returns the
    ``warehouse.tables`` keys of the rebuilt tables.
    """
    warehouse = warehouse.with_settings(write_mode=WriteMode.REBUILD)
    warehouse.setup()
    tables = warehouse.tables
    steps = (
        ("silver_titles", ("bronze_titles",), silver.build_titles),
        ("silver_ratings", ("bronze_ratings",), silver.build_ratings),
        ("gold_movies", ("silver_titles", "silver_ratings"), gold.run),
    )
    rebuilt_tables = []
    for target, inputs, build in steps:
        if tables[target].written_at() <= max(
            tables[name].written_at() for name in inputs
        ):
            build(warehouse)
            rebuilt_tables.append(target)
    return rebuilt_tables


def apply_arrivals(
    warehouse: Warehouse, title_changes: DataFrame, ratings: DataFrame
) -> None:
    """Merge raw catalog changes and ratings into silver, and upsert the affected movies into gold.

    Affected movies are derived from the input records rather than from changes to silver, so a
    retry also completes a call that failed between layers. Ratings are read and cleaned once and
    reused for both layers.
    """
    rules = warehouse.rules
    titles = silver.parse_titles(title_changes, rules)
    cleaned_ratings = silver.clean_ratings(ratings, rules)
    with working_storage(warehouse.spark):
        numbered_ratings, _ = run_together(
            warehouse.spark,
            lambda: with_arrival_number(cleaned_ratings),
            lambda: silver.merge_titles(warehouse, title_changes),
        )
        affected_keys = gold.update_film_summaries(warehouse, titles, numbered_ratings)
        run_together(
            warehouse.spark,
            lambda: silver.append_ratings(warehouse, ratings, cleaned=numbered_ratings),
            lambda: gold.refresh_movies(
                warehouse, affected_keys, warehouse.film_summaries.last_written()
            ),
        )


def reload_years(warehouse: Warehouse, years: Sequence[int]) -> None:
    """Reload the given file years of silver ratings from bronze and rebuild the film summaries."""
    silver.reload_rating_years(warehouse, years)
    gold.rebuild_film_summaries(warehouse)


def compact(warehouse: Warehouse) -> list[str]:
    """Compact incremental writes to silver and gold into files of the target size.

    Data and schema are unchanged. Superseded directories written by this process are deleted.
    Those written by other processes may still have readers, so their paths are returned for the
    owner to clean up.
    """
    incremental_tables = (
        warehouse.silver_titles,
        warehouse.silver_ratings,
        warehouse.gold_movies,
    )
    retained_paths = []
    for table in (
        *incremental_tables,
        warehouse.film_summaries,
        warehouse.latest_corrections,
    ):
        if table.restore():
            table.compact(warehouse.settings.target_file_bytes)
            retained_paths += table.free_superseded()
    return retained_paths
