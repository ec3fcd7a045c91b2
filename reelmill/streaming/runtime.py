"""Start streaming queries and write their micro-batches.

After a failure, Spark retries the last batch with the same batch ID. Retries are idempotent because
every job skips data it has already written, merges by key or overwrites that batch's rows. No job
sets a watermark: deliveries can be months late and must not be dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr, lit
from pyspark.sql.streaming import StreamingQuery

from reelmill.operators.dedupe import desc_nulls_last, deduplicate_by_key
from reelmill.plans.bronze import RUN_NUMBER
from reelmill.session import session_options, working_storage
from reelmill.sources.tables import Table

# State never expires and would outgrow the heap, so default to the disk-backed RocksDB state store.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint, trigger and shuffle settings for a streaming query.

    Attributes:
        checkpoint: Checkpoint location in shared storage. Must be unique to this query.
        interval: Processing-time trigger interval, such as ``"1 minute"``. If unset, the query
            processes all available input and stops.
        partitions: Number of shuffle partitions, defaulting to the session's. The number of state
            partitions is fixed when the query first starts.
    """

    checkpoint: str
    interval: str | None = None
    partitions: int | None = None

    def start(
        self, rows: DataFrame, batch_handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that passes each batch of ``rows`` and its ID to ``batch_handler``."""
        spark = rows.sparkSession

        def run_batch(batch: DataFrame, batch_id: int) -> None:
            with working_storage(spark):
                batch_handler(batch, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            rows.writeStream.outputMode("update")
            .foreachBatch(run_batch)
            .trigger(**trigger)
        )
        # A query copies the session config at startup, so the overrides are only needed here.
        with session_options(spark, self._options(spark)):
            return writer.start(checkpointLocation=self.checkpoint)

    def _options(self, spark: SparkSession) -> dict[str, object]:
        unset_keys = (
            key for key in STATE_DEFAULTS if spark.conf.get(key, None) is None
        )
        options: dict[str, object] = {key: STATE_DEFAULTS[key] for key in unset_keys}
        if self.partitions:
            options["spark.sql.shuffle.partitions"] = self.partitions
        return options


def deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregate combines
    them before the shuffle. The timestamp is constant within a batch and unchanged on retry.
    """
    return (
        rows.withColumn("_batchTime", current_timestamp())
        .groupBy(*rows.columns)
        .agg(expr("min(_batchTime) = max(_batchTime) AS _isNew"))
        .filter("_isNew")
        .drop("_isNew")
    )


def append_batch(table: Table, rows: DataFrame, batch: int) -> None:
    """Write a batch to its own run-number partition. This stream must be the table's only writer.

    The first batch overwrites the table, since a new stream reprocesses all input.
    """
    run_number = batch + 1
    rows = rows.withColumn(RUN_NUMBER, lit(run_number))
    if batch == 0:
        table.replace(rows, RUN_NUMBER, always=[run_number])
    else:
        table.restore()
        table.replace_partitions(rows, [run_number])


def read_latest_per_key(table: Table, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key from a table where each batch appends its changed rows."""
    return deduplicate_by_key(
        table.read(), keys, [desc_nulls_last(RUN_NUMBER)], tie_break=[]
    ).drop(RUN_NUMBER)
