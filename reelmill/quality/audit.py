"""Run data quality checks on the layer tables and write the findings to audit tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from reelmill.plans import silver
from reelmill.quality import conformance, feed, losses
from reelmill.session import run_together, working_storage
from reelmill.sources.tables import Table
from reelmill.warehouse import Warehouse


@dataclass(frozen=True)
class LayerFrames:
    """DataFrames for the five layer tables, with record IDs on bronze and silver rows."""

    raw_titles: DataFrame
    raw_ratings: DataFrame
    titles: DataFrame
    ratings: DataFrame
    movies: DataFrame

    @classmethod
    def of(cls, warehouse: Warehouse) -> LayerFrames:
        """Read the current layer tables from ``warehouse``."""
        return cls(
            silver.with_record_id(warehouse.bronze_titles.read(), "rowId"),
            silver.with_record_id(warehouse.bronze_ratings.read(), "recordId"),
            silver.with_record_id(warehouse.silver_titles.read(), "rowId"),
            silver.with_record_id(warehouse.silver_ratings.read(), "recordId"),
            warehouse.gold_movies.read(),
        )

    @property
    def listings(self) -> DataFrame:
        """All bronze listings, cleaned and typed."""
        return silver.parse_titles(self.raw_titles)


CHECKS: dict[str, Callable[[LayerFrames], DataFrame]] = {
    "rejected_titles": lambda layers: losses.rejected_titles(layers.raw_titles),
    "rejected_ratings": lambda layers: losses.rejected_ratings(layers.raw_ratings),
    "discarded_listings": lambda layers: losses.discarded_listings(layers.listings),
    "row_fates": lambda layers: losses.row_fates(
        layers.listings, silver.parse_ratings(layers.raw_ratings)
    ),
    "file_lineage": lambda layers: feed.file_lineage(layers.raw_ratings),
    "rating_conflicts": lambda layers: feed.find_conflicting_ratings(layers.ratings),
    "match_coverage": lambda layers: conformance.compute_coverage_by_year(
        layers.movies, layers.ratings
    ),
    "field_provenance": lambda layers: conformance.field_provenance(
        layers.titles, layers.ratings
    ),
    "disagreements": lambda layers: conformance.find_source_conflicts(
        layers.titles, layers.ratings
    ),
    "value_violations": lambda layers: conformance.value_violations(layers.movies),
}


def get_findings_table(warehouse: Warehouse, check_name: str) -> Table:
    """Return the audit table for the named check in :data:`CHECKS`."""
    return warehouse.table("silver", f"audit_{check_name}")


def run(warehouse: Warehouse, checks: Iterable[str] = CHECKS) -> None:
    """Write each quality check's findings to an audit_<check> table in the silver database."""
    layers = LayerFrames.of(warehouse)

    def write_findings(check_name: str) -> None:
        get_findings_table(warehouse, check_name).replace(CHECKS[check_name](layers))

    with working_storage(warehouse.spark):
        run_together(
            warehouse.spark,
            *(partial(write_findings, check_name) for check_name in checks),
        )
