"""The five tables that make up a deployment's bronze, silver and gold layers."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import SparkSession

from reelmill.session import new_shared_folder_path
from reelmill.settings import Rules, Settings
from reelmill.sources import folders
from reelmill.sources.keyed_tables import KeyedTable
from reelmill.sources.tables import Table

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Warehouse:
    """Binds settings to a Spark session and exposes the tables that jobs read and write."""

    spark: SparkSession
    settings: Settings

    @classmethod
    def scratch(cls, spark: SparkSession, **settings: Any) -> Warehouse:
        """Create an empty warehouse in shared storage with unique database names."""
        suffix = uuid.uuid4().hex[:12]
        databases = {
            f"{layer}_database": f"movies_{layer}_{suffix}" for layer in LAYERS
        }
        return cls(
            spark,
            Settings(
                new_shared_folder_path(spark, "warehouse"), **databases, **settings
            ),
        )

    def with_settings(self, **overrides: Any) -> Warehouse:
        """Return a copy of this warehouse with the given settings overridden."""
        return Warehouse(self.spark, replace(self.settings, **overrides))

    def table(self, layer: str, name: str) -> Table:
        """Return the table ``name`` in the database and folder of ``layer``."""
        settings = self.settings
        folder = f"{settings.storage_root.rstrip('/')}/{layer}/{name}"
        database = getattr(settings, f"{layer}_database")
        return Table(self.spark, database, name, folder, settings.table_format)

    def keyed_table(self, layer: str, name: str, keys: Sequence[str]) -> KeyedTable:
        """Like :meth:`table`, but return a table that uses ``keys`` as its merge keys."""
        return KeyedTable(**vars(self.table(layer, name)), keys=tuple(keys))

    @property
    def rules(self) -> Rules:
        return self.settings.rules

    @property
    def bronze_titles(self) -> Table:
        return self.table("bronze", self.settings.bronze_titles_table)

    @property
    def bronze_ratings(self) -> Table:
        return self.table("bronze", self.settings.bronze_ratings_table)

    @property
    def silver_titles(self) -> KeyedTable:
        return self.keyed_table(
            "silver", self.settings.silver_titles_table, self.rules.title_key
        )

    @property
    def silver_ratings(self) -> Table:
        return self.table("silver", self.settings.silver_ratings_table)

    @property
    def gold_movies(self) -> KeyedTable:
        return self.keyed_table(
            "gold", self.settings.gold_movies_table, self.rules.film_key
        )

    @property
    def film_summaries(self) -> KeyedTable:
        """Per-film rating aggregates used to build gold. Created only by incremental runs."""
        name = f"{self.settings.silver_ratings_table}_by_film"
        return self.keyed_table("silver", name, self.rules.film_key)

    @property
    def latest_corrections(self) -> KeyedTable:
        """The latest change per listing ID. Created only when corrections are applied."""
        name = f"{self.settings.silver_titles_table}_corrections"
        return self.keyed_table("silver", name, ["showId"])

    @property
    def tables(self) -> dict[str, Table]:
        """The layer tables keyed by role, in build order."""
        return {
            "bronze_titles": self.bronze_titles,
            "bronze_ratings": self.bronze_ratings,
            "silver_titles": self.silver_titles,
            "silver_ratings": self.silver_ratings,
            "gold_movies": self.gold_movies,
        }

    def stored_tables(self) -> list[Table]:
        """List every table with a folder in any layer, including report and auxiliary tables."""
        root = self.settings.storage_root.rstrip("/")
        known_tables = (
            *self.tables.values(),
            self.film_summaries,
            self.latest_corrections,
        )
        tables_by_folder = {table.folder: table for table in known_tables}
        return [
            tables_by_folder.get(f"{root}/{layer}/{name}") or self.table(layer, name)
            for layer in LAYERS
            for name in folders.children(self.spark, f"{root}/{layer}")
        ]

    def adds_to(self, table: Table) -> bool:
        """Return whether to load ``table`` incrementally. A new table always gets a full load."""
        return self.settings.incremental and table.restore()

    def setup(self) -> None:
        """Set the session time zone to UTC, create the layer databases and register stored tables.

        This is idempotent and does not modify any data.
        """
        self.spark.conf.set("spark.sql.session.timeZone", "UTC")
        for table in self.tables.values():
            table.create_database()
            table.restore()
