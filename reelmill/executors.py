"""Run this package's Arrow functions on executors where it is not installed."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmill.session import new_shared_folder_path, repartition_for_fanout
from reelmill.sources import folders

Batches = Iterator[pa.RecordBatch]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_package_lock = Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` via ``mapInArrow``, shipping the package to executors once per application."""
    _distribute_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_blocks(
    left_df: DataFrame,
    right_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``block`` and apply ``func``, shipping the package to executors."""
    _distribute_package(left_df.sparkSession)
    # Re-alias the columns to avoid ambiguous references when one side derives from the other.
    left_grouped, right_grouped = (
        repartition_for_fanout(df.toDF(*df.columns), "block").groupBy("block")
        for df in (left_df, right_df)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(func, schema)


def _distribute_package(spark: SparkSession) -> None:
    with _package_lock:
        if spark.sparkContext not in _contexts_with_package:
            spark.sparkContext.addPyFile(_store_package(spark))
            _contexts_with_package.add(spark.sparkContext)


def _store_package(spark: SparkSession) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        pending = [(__package__, resources.files(__package__))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = new_shared_folder_path(spark, "package") + ".zip"
    fs, hadoop_path = folders.resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    return folders.qualify_path(spark, path)
