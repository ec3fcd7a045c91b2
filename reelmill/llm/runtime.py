"""Materialization of intermediate results in full-corpus jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from reelmill.session import materialize, session_options

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(df: DataFrame, options: Mapping[str, object] | None = None) -> DataFrame:
    """Materialize ``df`` with the given session ``options`` and eager shuffle file cleanup.

    Shuffle files otherwise remain until the next garbage collection and can accumulate to
    several times the corpus size over multiple stages.
    """
    with session_options(df.sparkSession, {**_SHUFFLE_CLEANUP_CONF, **(options or {})}):
        return materialize(df)
