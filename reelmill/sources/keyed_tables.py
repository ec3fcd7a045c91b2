"""Merge-on-read tables with one row per key, whose write cost scales with the size of the changes.

An external base table holds the rows from the last rebuild. Each merge writes only its changed
rows, as a new partition of a changes table. The table name refers to a view of the latest row per
key, and redefining that view atomically commits a rebuild, merge or compaction.
Reads get more expensive as changes accumulate, until compaction merges them into a new base table.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from reelmill.functions.names import name_list, quoted
from reelmill.operators.columns import get_existing_columns
from reelmill.operators.dedupe import desc_nulls_last, lowest
from reelmill.operators.joins import lookup_join, bloom_prefilter
from reelmill.sources import folders
from reelmill.sources.tables import WRITE_TIME_PATTERN, Table

MERGE_NUMBER = "_mergeNumber"
TOMBSTONE_COLUMN = "_removed"


class _BackingTables(NamedTuple):
    """The view's base and changes tables, and the number of committed merges."""

    base: Table
    changes: Table
    merges: int


@dataclass(frozen=True)
class KeyedTable(Table):
    """A table that supports upserts and deletes by ``keys``, using null-safe key equality."""

    keys: tuple[str, ...] = ()

    def change(
        self,
        df: DataFrame,
        removed: DataFrame | None = None,
        *,
        merge_schema: bool = True,
    ) -> None:
        """Upsert ``df`` (one row per key) and delete the keys in ``removed`` that aren't in ``df``.

        Columns missing from either side are filled with nulls. A table written by another tool is
        rewritten once to convert it to a base table.
        """
        if not self.restore():
            self.replace(df)
            return
        self.new_columns(df, merge_schema)
        if not (backing := self._parts()):
            self.compact()
            backing = self._parts()
        changes_df = df.withColumn(TOMBSTONE_COLUMN, lit(False))
        if removed is not None:
            tombstones_df = removed.select(
                *get_existing_columns(df, self.keys)
            ).withColumn(TOMBSTONE_COLUMN, lit(True))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        merge_number = backing.merges + 1
        changes_df = changes_df.withColumn(MERGE_NUMBER, lit(merge_number))
        if backing.merges:
            backing.changes.replace_partitions(changes_df, [merge_number])
        else:
            backing.changes.replace(changes_df, MERGE_NUMBER, always=[merge_number])
        self._publish(backing._replace(merges=merge_number))

    def rows_with_keys(
        self, keys_df: DataFrame, together: Sequence[str] = (), *, repeats: bool = True
    ) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, shuffling very few other rows.

        Rows are co-partitioned by the key columns in ``together``, ready for grouping on them.
        The scan is prefiltered on only those columns, so other tables can reuse the Bloom filter.
        Set ``repeats=False`` to save a shuffle when ``keys_df`` has no duplicate keys.
        """
        keys = get_existing_columns(keys_df, self.keys)
        versions_df = self._versions()
        keys_df = keys_df.select(*keys)
        candidates_df = bloom_prefilter(versions_df, keys_df, together or keys)
        if repeats:
            keys_df = keys_df.distinct()
        if MERGE_NUMBER not in versions_df.columns:
            return lookup_join(candidates_df, keys_df, keys, "left_semi")
        # Sort each lookup row directly before its key's latest version, so one shuffle is enough.
        lookup_df = keys_df.withColumn("_request", lit(True))
        combined_df = candidates_df.unionByName(lookup_df, allowMissingColumns=True)
        order_by = f"{desc_nulls_last('_request')}, {desc_nulls_last(MERGE_NUMBER)}, {lowest(TOMBSTONE_COLUMN)}"
        follows_lookup = (
            f"lag(_request) OVER (PARTITION BY {name_list(keys)} ORDER BY {order_by})"
        )
        return (
            combined_df.repartition(*(together or keys))
            .withColumn("_request", expr(f"_request IS NULL AND {follows_lookup}"))
            .filter(f"_request AND {TOMBSTONE_COLUMN} IS NOT TRUE")
            .drop("_request", MERGE_NUMBER, TOMBSTONE_COLUMN)
        )

    def possible_keys(self, keys_df: DataFrame) -> DataFrame:
        """Filter ``keys_df`` with a Bloom filter of the stored keys. False positives may remain."""
        return bloom_prefilter(
            keys_df, self._versions(), get_existing_columns(keys_df, self.keys)
        )

    def last_written(self) -> DataFrame:
        """Return the latest merge's upserts, or all rows if no merge followed the last rewrite."""
        backing = self._parts()
        if not (backing and backing.merges):
            return self.read()
        latest_df = self._versions().filter(
            f"{MERGE_NUMBER} = {backing.merges} AND NOT {TOMBSTONE_COLUMN}"
        )
        return latest_df.drop(MERGE_NUMBER, TOMBSTONE_COLUMN)

    def append(self, df: DataFrame, *, merge_schema: bool = True) -> None:
        """Compact any changes, then append rows without checking for duplicate keys."""
        backing = self._parts() if self.restore() else None
        if not backing:
            super().append(df, merge_schema=merge_schema)
            return
        if backing.merges:
            self.compact()
            backing = self._parts()
        backing.base.append(df, merge_schema=merge_schema)
        self._publish(backing)

    def unregister(self) -> None:
        """Drop the view and its backing tables from the catalog, keeping the data files."""
        if backing := self._parts():
            self.spark.sql(f"DROP VIEW {self.name}")
            _unregister_backing_tables(backing)
        else:
            super().unregister()

    def location(self) -> str:
        """Return the base table's location, which also contains the changes table."""
        return (
            backing.base.location()
            if (backing := self._parts())
            else super().location()
        )

    def _versions(self) -> DataFrame:
        """Return the base rows plus any committed changes with their merge numbers."""
        backing = self._parts()
        if not (backing and backing.merges):
            return self.read()
        changes_df = backing.changes.read().filter(
            f"{MERGE_NUMBER} <= {backing.merges}"
        )
        return backing.base.read().unionByName(changes_df, allowMissingColumns=True)

    def _parts(self) -> _BackingTables | None:
        """Return the backing tables, or None if the name doesn't refer to a keyed table's view."""
        view_text = self._describe().get("view_text", "") if self.exists() else ""
        time_match = re.search(f"__({WRITE_TIME_PATTERN})`", view_text)
        merge_match = re.search(f"{MERGE_NUMBER} <= ([0-9]+)", view_text)
        return (
            self._parts_at(time_match[1], int(merge_match[1]) if merge_match else 0)
            if time_match
            else None
        )

    def _parts_at(self, timestamp: str, merge_count: int = 0) -> _BackingTables:
        name = f"{self.table}__{timestamp}"
        folder = f"{self.folder}/{timestamp}-whole"
        base, changes = (
            Table(
                self.spark,
                self.database,
                name + suffix,
                folder + subfolder,
                self.file_format,
            )
            for suffix, subfolder in (("", ""), ("_changes", "/_changes"))
        )
        return _BackingTables(base, changes, merge_count)

    def _can_point_to(self, schema: StructType) -> bool:
        return False

    def _define(
        self, schema: StructType, partition_by: str | None, locations: list[str]
    ) -> None:
        backing = self._parts_at(
            posixpath.basename(locations[0]).removesuffix("-whole")
        )
        if locations[0] != folders.qualify_path(self.spark, backing.base.folder):
            self.unregister()
            plain_table = Table(
                self.spark, self.database, self.table, self.folder, self.file_format
            )
            plain_table._define(schema, partition_by, locations)
            return
        previous_backing = self._parts()
        self.create_database()
        backing.base._define(schema, partition_by, locations)
        if backing.changes.restore():
            backing = backing._replace(merges=max(backing.changes.partitions()))
        if not previous_backing:
            super().unregister()
        self._publish(backing, "ALTER" if previous_backing else "CREATE")
        if previous_backing and previous_backing.base != backing.base:
            _unregister_backing_tables(previous_backing)

    def _alter(self, clause: str) -> None:
        self.spark.sql(
            f"ALTER {'VIEW' if self._parts() else 'TABLE'} {self.name} {clause}"
        )

    def _publish(self, backing: _BackingTables, command: str = "ALTER") -> None:
        query = (
            self._newest_rows(backing)
            if backing.merges
            else f"SELECT * FROM {backing.base.name}"
        )
        self.spark.sql(f"{command} VIEW {self.name} AS {query}")

    def _newest_rows(self, backing: _BackingTables) -> str:
        """Build the SQL query that selects the latest row per key.

        Only the changes are sorted, and the base table isn't shuffled as long as they are small.
        """
        base_df = backing.base.read()
        changes_df = backing.changes.read().drop(MERGE_NUMBER, TOMBSTONE_COLUMN)
        new_dtypes = changes_df.drop(*base_df.columns).dtypes
        null_columns = "".join(
            f", CAST(NULL AS {dtype}) AS {quoted(name)}" for name, dtype in new_dtypes
        )
        keys = get_existing_columns(base_df, self.keys)
        join_condition = " AND ".join(
            f"base.{key} <=> changed.{key}" for key in map(quoted, keys)
        )
        from_changes = (
            f"FROM {backing.changes.name} WHERE {MERGE_NUMBER} <= {backing.merges}"
        )
        window_spec = f"PARTITION BY {name_list(keys)} ORDER BY {MERGE_NUMBER} DESC, {TOMBSTONE_COLUMN}"
        return f"""
            SELECT base.*{null_columns} FROM {backing.base.name} base
            LEFT ANTI JOIN (SELECT {name_list(keys)} {from_changes}) changed ON {join_condition}
            UNION ALL
            SELECT {name_list([*base_df.columns, *dict(new_dtypes)])}
            FROM (SELECT *, row_number() OVER ({window_spec}) AS _place {from_changes})
            WHERE _place = 1 AND NOT {TOMBSTONE_COLUMN}"""


def _unregister_backing_tables(backing: _BackingTables) -> None:
    backing.changes.unregister()
    backing.base.unregister()
