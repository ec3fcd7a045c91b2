"""External catalog tables that never expose partial writes to readers.

Every overwrite goes to a new subfolder of the table's folder, and the catalog is updated only
after the write succeeds. A failed job therefore leaves the table unchanged, and a table can be
overwritten by a query that reads from it. Superseded folders are kept until explicitly cleaned up,
since queries may still be reading them. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import math
import posixpath
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructField, StructType

from reelmill.functions.names import quoted, sql_string
from reelmill.operators.columns import ensure_columns
from reelmill.settings import Settings
from reelmill.sources import folders

# Write folders are named by timestamp and scope (full table or individual partitions).
WRITE_TIME_PATTERN = "[0-9]{8}T[0-9]{12}"
_WRITE_FOLDER_PATTERN = re.compile(f"{WRITE_TIME_PATTERN}-(whole|partitions)")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The _SUCCESS marker identifies complete writes, so it is enabled regardless of cluster config.
MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class SchemaMismatchError(ValueError):
    """Raised when a write is rejected for an incompatible schema. The table is left unchanged."""


@dataclass(frozen=True)
class Table:
    """An external table and its data folder, partitioned by at most one integer column."""

    spark: SparkSession
    database: str
    table: str
    folder: str
    file_format: str = "parquet"

    @property
    def name(self) -> str:
        """The qualified table name, quoted for use in SQL."""
        return f"{quoted(self.database)}.{quoted(self.table)}"

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table by its catalog name."""
        return self.spark.table(self.name)

    def replace(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        always: Sequence[int | None] = (),
    ) -> None:
        """Overwrite the data and schema, creating the database and table if needed.

        Partitions listed in ``always`` are created even if they are empty.
        """
        location = self._write(df, "whole", partition_by, always)
        if partition_by is None and self.exists() and self._can_point_to(df.schema):
            self._add_columns(self.new_columns(df))
            self._alter(f"SET LOCATION {sql_string(location)}")
        else:
            self._define(df.schema, partition_by, [location])

    def append(self, df: DataFrame, *, merge_schema: bool = True) -> None:
        """Append rows by column name without rewriting existing data. Missing columns become null.

        New columns are added to the schema, or raise :class:`SchemaMismatchError` if
        ``merge_schema`` is False.
        """
        if not self.restore():
            self.replace(df)
            return
        self._add_columns(self.new_columns(df, merge_schema))
        existing_df = self.read()
        aligned_df = ensure_columns(df, dict(existing_df.dtypes)).selectExpr(
            *map(quoted, existing_df.columns)
        )
        aligned_df.write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

    def replace_partitions(
        self,
        df: DataFrame,
        partition_values: Sequence[int | None],
        *,
        merge_schema: bool = True,
    ) -> None:
        """Overwrite the partitions in ``df`` and truncate any others in ``partition_values``.

        All remaining partitions are unchanged. Each partition is swapped atomically, and an
        interrupted call can be completed by retrying it.
        """
        column = self.partition_column()
        if column is None:
            raise ValueError(f"Table {self.name} is not partitioned")
        new_fields = self.new_columns(df, merge_schema)
        location = self._write(df, "partitions", column, partition_values)
        self._add_columns(new_fields)
        self._point_partitions_to(column, location)

    def compact(self, target_file_bytes: int = Settings.target_file_bytes) -> None:
        """Compact into files of about ``target_file_bytes``, never increasing the file count.

        All rows remain readable throughout, and table properties are preserved.
        """
        column = self.partition_column()
        properties = self.properties()
        df = self.read()
        partition_values = self.partitions() if column else [None]
        max_tasks = len(df.inputFiles()) - len(partition_values) + 1
        num_tasks = max(
            1, min(math.ceil(self.size_in_bytes() / target_file_bytes), max_tasks)
        )
        if column:
            partitioned_df = df.repartitionByRange(
                num_tasks, column, xxhash64(*map(quoted, df.columns))
            )
            location = self._write(partitioned_df, "whole", column, partition_values)
            self._point_partitions_to(column, location)
            self._alter(f"SET LOCATION {sql_string(location)}")
        else:
            self.replace(df.repartition(num_tasks))
        if properties:
            self.set_properties(properties)

    def new_columns(
        self, df: DataFrame, merge_schema: bool = True
    ) -> list[StructField]:
        """Return the fields of ``df`` that aren't in the table schema.

        Raises :class:`SchemaMismatchError` if a column's type differs, or if there are new fields
        and ``merge_schema`` is False.
        """
        existing_types = {name.lower(): dtype for name, dtype in self.read().dtypes}
        for name, dtype in df.dtypes:
            if existing_types.get(name.lower(), dtype) != dtype:
                raise SchemaMismatchError(
                    f"Column {name} is {existing_types[name.lower()]} in {self.name}, not {dtype}"
                )
        new_fields = [
            field for field in df.schema if field.name.lower() not in existing_types
        ]
        if new_fields and not merge_schema:
            names = ", ".join(field.name for field in new_fields)
            raise SchemaMismatchError(
                f"{self.name} lacks {names}, and schema merging is off"
            )
        return new_fields

    def create_database(self) -> None:
        """Create the table's database if it doesn't exist."""
        if not self.spark.catalog.databaseExists(quoted(self.database)):
            location = sql_string(
                folders.qualify_path(self.spark, posixpath.dirname(self.folder))
            )
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION {location}"
            )

    def restore(self) -> bool:
        """Register the table if it is missing from the catalog but its folder has complete data.

        Returns whether the table exists afterwards.
        """
        if self.exists():
            return True
        has_data = bool(self._current_folders())
        if has_data:
            self.register()
        return has_data

    def register(self, location: str | None = None) -> None:
        """Register existing files under the table's name without copying them.

        Uses the files at ``location`` if given, otherwise the current files in the table's folder.
        """
        locations = [location] if location else self._current_folders()
        if not locations:
            raise FileNotFoundError(f"{self.folder} holds no complete table")
        locations = [folders.qualify_path(self.spark, path) for path in locations]
        partitions = self._partition_folders(locations)
        reader = self.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        schema = reader.load(
            list(map(folders.glob_literal, locations)), self.file_format
        ).schema
        column = next(
            (posixpath.basename(p).split("=")[0] for p in partitions.values()), None
        )
        self._define(
            schema.add(column, "integer") if column else schema, column, locations
        )

    def unregister(self) -> None:
        """Drop the table from the catalog, keeping its data files.

        Managed tables are rejected because dropping them would delete their files.
        """
        if not self.exists():
            return
        if self._describe()["type"] != "EXTERNAL":
            raise ValueError(
                f"{self.name} is not an external table; choose another name"
            )
        self.spark.sql(f"DROP TABLE {self.name}")

    def partition_column(self) -> str | None:
        """Return the partition column, or None if the table is unpartitioned."""
        return next(iter(self._describe().get("partition_columns", ())), None)

    def partitions(self) -> list[int | None]:
        """Return the partition values registered in the catalog."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [_parse_partition_value(row[0]) for row in partition_rows]

    def properties(self) -> dict[str, str]:
        """Return the table properties from the catalog."""
        return self._describe().get("table_properties", {})

    def set_properties(self, properties: Mapping[str, object]) -> None:
        """Set table properties in a single catalog update."""
        pairs = (
            f"{sql_string(key)} = {sql_string(value)}"
            for key, value in properties.items()
        )
        self._alter(f"SET TBLPROPERTIES ({', '.join(pairs)})")

    def location(self) -> str:
        """Return the table location registered in the catalog."""
        return self._describe().get("location", "")

    def size_in_bytes(self) -> int:
        """Return the total size of the latest full write and all subsequent writes."""
        locations = self._current_folders() or [self.location()]
        return sum(
            folders.size_in_bytes(self.spark, location) for location in locations
        )

    def written_at(self) -> str:
        """Return the write time of the visible data as a sortable string (empty if unknown)."""
        registered_name = posixpath.basename(self.location()) if self.exists() else ""
        current_names = [posixpath.basename(path) for path in self._current_folders()]
        visible_names = (
            current_names if registered_name in current_names else [registered_name]
        )
        return max(filter(_WRITE_FOLDER_PATTERN.fullmatch, visible_names), default="")

    def superseded_folders(self) -> list[str]:
        """Return older write folders that neither the catalog nor :meth:`restore` needs."""
        current_folders = self._current_folders()
        if not current_folders:
            return []
        referenced_paths = [
            current_folders[0],
            *self._partition_folders(current_folders).values(),
        ]
        if self.exists():
            referenced_paths += [self.location(), *self.read().inputFiles()]
        referenced_names = {
            name for path in referenced_paths for name in path.split("/")
        }
        older_folders = (
            path for path in self._write_folders() if path < current_folders[-1]
        )
        return [
            path
            for path in older_folders
            if posixpath.basename(path) not in referenced_names
        ]

    def free_superseded(self) -> list[str]:
        """Delete the superseded folders written by this process and return the remaining ones.

        Call this only after all queries that started before the last rewrite have finished.
        """
        superseded = (
            folders.qualify_path(self.spark, path) for path in self.superseded_folders()
        )
        return [
            path
            for path in superseded
            if not folders.remove_owned_folder(self.spark, path)
        ]

    def _new_folder(self, scope: str) -> str:
        now = datetime.now(timezone.utc)
        path = f"{self.folder}/{now:%Y%m%dT%H%M%S%f}-{scope}"
        return folders.register_owned_path(folders.qualify_path(self.spark, path))

    def _write(
        self,
        df: DataFrame,
        scope: str,
        column: str | None,
        always: Sequence[int | None],
    ) -> str:
        location = self._new_folder(scope)
        df.write.option(MARK_SUCCESS_KEY, True).save(
            location, self.file_format, partitionBy=column
        )
        if column:
            written_partitions = self._partition_folders([location])
            if scope == "whole" and not written_partitions and not always:
                always = [None]
            # Write a zero-row file to each empty partition so the schema can still be inferred.
            for value in set(always) - set(written_partitions):
                partition_path = (
                    f"{location}/{column}={_NULL_PARTITION if value is None else value}"
                )
                df.drop(column).limit(0).write.save(partition_path, self.file_format)
        return location

    def _write_folders(self) -> list[str]:
        names = folders.children(self.spark, self.folder)
        return [
            f"{self.folder}/{name}"
            for name in names
            if _WRITE_FOLDER_PATTERN.fullmatch(name)
        ]

    def _current_folders(self) -> list[str]:
        """Return the folders of the latest successful full write and later partition writes.

        A table folder populated by another tool is returned as is.
        """
        write_folders = self._write_folders()
        if not write_folders:
            names = folders.children(self.spark, self.folder)
            return [self.folder] if any(name[0] not in "._" for name in names) else []
        current_folders = []
        for location in reversed(write_folders):
            if folders.exists(self.spark, f"{location}/_SUCCESS"):
                current_folders.insert(0, location)
                if location.endswith("whole"):
                    return current_folders
        return []

    def _partition_folders(self, locations: Iterable[str]) -> dict[int | None, str]:
        return {
            _parse_partition_value(name): f"{location}/{name}"
            for location in locations
            for name in folders.children(self.spark, location)
            if "=" in name
        }

    def _define(
        self, schema: StructType, partition_by: str | None, locations: list[str]
    ) -> None:
        """Create the catalog entry, via a staging table if the table exists or is partitioned."""
        self.create_database()
        use_staging = partition_by is not None or self.exists()
        target = replace(self, table=f"{self.table}__next") if use_staging else self
        if use_staging:
            target.unregister()
        partition_clause = (
            f"PARTITIONED BY ({quoted(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE {target.name} ({_format_column_ddl(schema)}) USING {self.file_format} "
            f"{partition_clause} LOCATION {sql_string(locations[0])}"
        )
        if partition_by:
            target._add_partitions(partition_by, self._partition_folders(locations))
        if use_staging:
            self.unregister()
            target._alter(f"RENAME TO {self.name}")

    def _can_point_to(self, schema: StructType) -> bool:
        """Return whether the table definition can be reused for ``schema``, allowing new columns."""
        existing_fields = self.read().schema.fields
        if _format_column_ddl(
            schema.fields[: len(existing_fields)]
        ) != _format_column_ddl(existing_fields):
            return False
        metadata = self._describe()
        return metadata["type"] == "EXTERNAL" and not metadata.get("partition_columns")

    def _add_columns(self, fields: list[StructField]) -> None:
        if fields:
            self._alter(f"ADD COLUMNS ({_format_column_ddl(fields)})")

    def _add_partitions(self, column: str, locations: Mapping[int | None, str]) -> None:
        if locations:
            clauses = (
                f"{_format_partition_spec(column, value)} LOCATION {sql_string(location)}"
                for value, location in locations.items()
            )
            self._alter("ADD IF NOT EXISTS " + " ".join(clauses))

    def _point_partitions_to(self, column: str, location: str) -> None:
        partition_paths = self._partition_folders([location])
        self._add_partitions(column, partition_paths)
        for value, path in partition_paths.items():
            self._alter(
                f"{_format_partition_spec(column, value)} SET LOCATION {sql_string(path)}"
            )

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")

    def _describe(self) -> dict:
        (row,) = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name} AS JSON"
        ).collect()
        return json.loads(row[0])


def _format_column_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
    )


def _format_partition_spec(column: str, value: int | None) -> str:
    return f"PARTITION ({quoted(column)} = {'null' if value is None else int(value)})"


def _parse_partition_value(name: str) -> int | None:
    value = name.split("=", 1)[1]
    return None if value == _NULL_PARTITION else int(value)
