"""List and open input files on the executors.

Spark's built-in file listing goes through the driver, skips names that start with a dot or an
underscore, and can't open names that contain a colon. Upstream sources use such names, so this
module accesses files through Arrow file systems and returns the listing as a regular DataFrame.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from reelmill.executors import Batches, map_batches
from reelmill.functions.names import sql_string
from reelmill.session import materialize, release_materialized, get_task_count
from reelmill.sources import folders

# Lineage columns: a record's source file and its position in that file, excluding the header.
SOURCE_FILE = "_sourceFile"
RECORD_NUMBER = "_recordNumber"

# Suffix that Hadoop tools add to a file while it is being written.
IN_PROGRESS_SUFFIX = "._COPYING_"
# Temporary, marker and metadata files created by file systems and their tools.
_IGNORED_PATH_PATTERN = (
    rf"(^|/)(_temporary/|(_SUCCESS|\.DS_Store|\.[^/]*\.crc)$)|\{IN_PROGRESS_SUFFIX}$"
)

_ENTRY_SCHEMA = f"{SOURCE_FILE} string, is_folder boolean"
_SCHEME_AND_HOST = "^[^/]*:(//[^/]*)?"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class InputFiles:
    """Input files at or under the ``starts`` paths, filtered by the path regex ``accepted``.

    All paths are relative to ``root``.
    """

    spark: SparkSession
    root: str
    starts: tuple[str, ...]
    accepted: str = ""

    @classmethod
    def everything(cls, spark: SparkSession, path: str | None) -> InputFiles:
        """Select a single file, or all files in a folder recursively."""
        path = _require_existing_path(spark, path)
        root, start_path = (
            posixpath.split(path) if folders.is_file(spark, path) else (path, "")
        )
        return cls(spark, root, (start_path,))

    @classmethod
    def yearly(
        cls, spark: SparkSession, root: str | None, folder: str, years: Iterable[int]
    ) -> InputFiles:
        """Select the files matching ``<root>/<folder>/<year>/*.csv``.

        Only the requested years are listed. Missing year folders are ignored.
        """
        prefix = posixpath.join(folder.strip("/"), "")
        pattern = rf"^([^/]+/){{{prefix.count('/') + 1}}}[^/]*\.csv\z"
        return cls(
            spark,
            _require_existing_path(spark, root),
            tuple(f"{prefix}{y}" for y in years),
            pattern,
        )

    def paths(self) -> DataFrame:
        """Return the materialized ``_sourceFile`` paths of non-empty files without opening them."""
        return self._listed("true")

    def hidden_paths(self) -> DataFrame:
        """Return the :meth:`paths` with hidden names, which :meth:`arriving_paths` skips."""
        return self._listed(f"rlike({SOURCE_FILE}, '(^|/)[._]')")

    def arriving_paths(self) -> DataFrame:
        """Return a streaming version of :meth:`paths` that discovers new files and folders.

        By default, Spark would launch one listing task per new file, so this caps the session's
        listing parallelism unless it is already configured.
        """
        if self.spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
            self.spark.conf.set(_LISTING_PARALLELISM_KEY, get_task_count(self.spark))
        start_globs = ",".join(map(folders.glob_literal, self.starts))
        pattern = folders.glob_literal(self.root) + (
            f"/{{{start_globs}}}" if start_globs else ""
        )
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        # By default, a stream ignores files over a week older than the latest file it has seen.
        files_df = reader.load(pattern, recursiveFileLookup=True, maxFileAge="36500d")
        absolute_path_expr = f"regexp_replace(path, '{_SCHEME_AND_HOST}', '')"
        root_length = len(re.sub(_SCHEME_AND_HOST, "", self.root).rstrip("/"))
        relative_path_expr = (
            f"substr({absolute_path_expr}, {root_length + 2}) AS {SOURCE_FILE}"
        )
        return self._chosen(files_df.selectExpr(relative_path_expr))

    def _listed(self, condition: str) -> DataFrame:
        """List files breadth-first, distributing each level's folders across tasks."""
        starts_expr = (
            f"CAST(array({', '.join(map(sql_string, self.starts))}) AS array<string>)"
        )
        pending_df = self.spark.range(1, numPartitions=1).selectExpr(
            f"explode({starts_expr})"
        )
        count, level_dfs = len(self.starts), []
        while count or not level_dfs:
            partitioned_df = pending_df.repartition(
                max(1, min(count, get_task_count(self.spark)))
            )
            level_dfs.append(
                materialize(
                    map_batches(
                        partitioned_df, partial(_list_entries, self.root), _ENTRY_SCHEMA
                    )
                )
            )
            pending_df = level_dfs[-1].filter("is_folder").select(SOURCE_FILE)
            count = pending_df.count()
        files_df = (
            reduce(DataFrame.union, level_dfs)
            .filter("NOT is_folder")
            .select(SOURCE_FILE)
        )
        paths_df = materialize(self._chosen(files_df).filter(condition))
        release_materialized(*level_dfs)
        return paths_df

    def _chosen(self, paths_df: DataFrame) -> DataFrame:
        include = sql_string(self.accepted)
        exclude = sql_string(_IGNORED_PATH_PATTERN)
        return paths_df.filter(
            f"{SOURCE_FILE} RLIKE {include} AND {SOURCE_FILE} NOT RLIKE {exclude}"
        )


@lru_cache(maxsize=8)
def arrow_location(folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a folder URI, which must include its scheme."""
    fs, path = FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", folder), safe=":/@"))
    return fs, path.rstrip("/")


def open_input(root: str, path: str) -> pa.NativeFile:
    """Open a file as a byte stream, decompressing it if its extension indicates a codec."""
    fs, folder = arrow_location(root)
    return fs.open_input_stream(f"{folder}/{path}")


def _list_entries(root: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """List each path's direct subfolders and non-empty files. A file path lists only that file."""
    fs, folder = arrow_location(root)
    for batch in batches:
        absolute_paths = [
            f"{folder}/{path}".rstrip("/") for path in batch[0].to_pylist()
        ]
        for file_info in fs.get_file_info(absolute_paths):
            is_folder = file_info.type == FileType.Directory
            entries = (
                fs.get_file_info(FileSelector(file_info.path))
                if is_folder
                else [file_info]
            )
            included = [
                e
                for e in entries
                if e.type == FileType.Directory or (e.is_file and e.size)
            ]
            paths = pa.array(
                [entry.path[len(folder) + 1 :] for entry in included], pa.string()
            )
            folder_flags = pa.array(
                [not entry.is_file for entry in included], pa.bool_()
            )
            yield pa.record_batch({SOURCE_FILE: paths, "is_folder": folder_flags})


def _require_existing_path(spark: SparkSession, path: str | None) -> str:
    """Return the qualified path, or raise if it doesn't exist.

    Otherwise a mistyped path would be treated as empty input and could wipe a table.
    """
    if not path or not folders.exists(spark, path):
        raise FileNotFoundError(f"Input {path!r} does not exist")
    return folders.qualify_path(spark, path)
