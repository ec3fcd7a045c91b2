"""Spark session helpers and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from reelmill.sources import folders

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM won't JIT-compile larger methods, so skip whole-stage codegen above this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every column expression dominates plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Directories created by materialize within the innermost working_storage block.
_working_folders: ContextVar[list[str]] = ContextVar("working_folders")
# Backing directory of each DataFrame returned by materialize.
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config, overridden by ``options``."""
    builder = SparkSession.builder.appName("reelmill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_OPTIONS, **(options or {})}).getOrCreate()


@contextmanager
def session_options(
    spark: SparkSession, options: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily set session options, restoring their previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def new_shared_folder_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/reelmill/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` by writing it to shared storage as Parquet and reading it back.

    This truncates lineage, tolerates executor loss, keeps generated IDs stable and gives the
    optimizer accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = folders.register_owned_path(new_shared_folder_path(spark, "step"))
    rows.write.parquet(path)
    _working_folders.get([]).append(path)
    materialized_df = spark.read.schema(rows.schema).parquet(folders.glob_literal(path))
    _materialized_folders[materialized_df] = path
    return materialized_df


def is_materialized(rows: DataFrame) -> bool:
    """Return whether ``rows`` came directly from :func:`materialize` and is not yet released."""
    return rows in _materialized_folders


def release_materialized(*steps: DataFrame) -> None:
    """Delete the backing directories of :func:`materialize` results that won't be read again.

    Other DataFrames are ignored.
    """
    for df in steps:
        if path := _materialized_folders.pop(df, None):
            folders.remove_owned_folder(df.sparkSession, path)


@contextmanager
def working_storage(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that :func:`materialize` created within the block.

    Use this for work that ends by writing its output tables, such as a job or a micro-batch.
    """
    created_paths: list[str] = []
    token = _working_folders.set(created_paths)
    try:
        yield
    finally:
        _working_folders.reset(token)
        for path in created_paths:
            folders.remove_owned_folder(spark, path)


def get_task_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, capped at two per core in local mode."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(num_partitions, 2 * spark.sparkContext.defaultParallelism)
        if _is_local(spark)
        else num_partitions
    )


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows``, by ``keys`` if given, before a fan-out step.

    Spark sizes tasks by input bytes, a poor estimate of the work in a step that multiplies rows.
    """
    return rows.repartition(get_task_count(rows.sparkSession), *keys)


def run_together(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle.

    Results are returned in input order. All steps finish before the first failure is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"
