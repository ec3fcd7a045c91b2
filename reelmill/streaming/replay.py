"""Replay stored deliveries through a streaming job in arrival order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import StreamingQuery

from reelmill.session import run_together, new_shared_folder_path, get_task_count
from reelmill.sources import folders
from reelmill.sources.deliveries import SECOND_RUN_FROM, split_by_arrival
from reelmill.sources.landing import land_files
from reelmill.streaming.runtime import StreamOptions

DELIVERIES = 3


@dataclass(frozen=True)
class ReplaySource:
    """A stream's input folder and the deliveries to write to it."""

    folder: str
    deliveries: Sequence[DataFrame]
    put: Callable[[DataFrame, str], object]

    @classmethod
    def of_records(
        cls, df: DataFrame, arrival_col: str, num_deliveries: int = DELIVERIES
    ) -> ReplaySource:
        """Create a source that delivers ``df`` as Parquet files."""
        return cls._of(
            df,
            arrival_col,
            num_deliveries,
            lambda delivery_df, path: delivery_df.write.parquet(path, mode="append"),
        )

    @classmethod
    def of_files(
        cls, archive_df: DataFrame, num_deliveries: int = DELIVERIES
    ) -> ReplaySource:
        """Create a source that delivers archived CSV files under their original paths."""
        return cls._of(archive_df, "landed_at", num_deliveries, land_files)

    def deliver(self, index: int) -> None:
        """Write the delivery at the zero-based ``index`` to the input folder."""
        self.put(self.deliveries[index], self.folder)

    def records(self, schema: str) -> DataFrame:
        """Read the input folder's Parquet files as a streaming DataFrame."""
        return (
            self.deliveries[0]
            .sparkSession.readStream.schema(schema)
            .parquet(self.folder)
        )

    @classmethod
    def _of(
        cls, df: DataFrame, arrival_col: str, num_deliveries: int, write_fn: Callable
    ) -> ReplaySource:
        folder = new_shared_folder_path(df.sparkSession, "inbox")
        folders.create(df.sparkSession, folder)
        quantiles = percentile_approx(
            arrival_col, [i / num_deliveries for i in range(num_deliveries)], 100
        )
        (start_times,) = df.agg(quantiles.cast("array<string>")).first()
        deliveries = []
        for cutoff in (start_times or [SECOND_RUN_FROM] * num_deliveries)[1:]:
            delivery_df, df = split_by_arrival(df, arrival_col, cutoff)
            deliveries.append(delivery_df)
        return cls(folder, [*deliveries, df], write_fn)


def replay(
    start_query: Callable[[StreamOptions], StreamingQuery], *sources: ReplaySource
) -> None:
    """Write the deliveries in order, restarting the job from its checkpoint for each one."""
    spark = sources[0].deliveries[0].sparkSession
    options = StreamOptions(
        new_shared_folder_path(spark, "stream"), partitions=get_task_count(spark)
    )
    for index in range(len(sources[0].deliveries)):
        run_together(spark, *(partial(source.deliver, index) for source in sources))
        start_query(options).awaitTermination()
