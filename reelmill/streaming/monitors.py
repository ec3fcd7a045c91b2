"""Streaming jobs that publish an updated summary after every micro-batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery

from reelmill.operators.dedupe import desc_nulls_last, deduplicate_by_key
from reelmill.operators.filters import filter_by_category
from reelmill.plans import gold, silver
from reelmill.plans.bronze import RUN_NUMBER
from reelmill.plans.reports import TOP_N
from reelmill.plans.silver import FILM_KEY, MOVIE
from reelmill.session import materialize
from reelmill.sources.tables import Table
from reelmill.streaming.runtime import StreamOptions, append_batch, deduplicate_stream
from reelmill.warehouse import Warehouse


def start_best_ratings(
    table: Table, ratings: DataFrame, options: StreamOptions
) -> StreamingQuery:
    """Track each film's best rating, appending the films updated by each batch to ``table``.

    The state holds one record per film, and each task partially aggregates before the shuffle.
    """
    cleaned_df = silver.clean_ratings(ratings)
    best_ratings_df = cleaned_df.groupBy(*FILM_KEY).agg(
        gold.best_record(cleaned_df, gold.SCORES).alias("best"),
        F.max("exportedAt").alias("lastExportedAt"),
    )
    output_df = best_ratings_df.select(*FILM_KEY, "best.*", "lastExportedAt")
    return options.start(output_df, partial(append_batch, table))


def start_daily_change_counts(
    table: Table, changes: DataFrame, options: StreamOptions, late_after_hours: int = 24
) -> StreamingQuery:
    """Maintain daily counts of catalog changes in ``table``.

    Each day's ``_runNumber`` identifies the batch that last updated it.
    """
    metrics_df = silver.parse_titles(changes).selectExpr(
        "updateId",
        "date(changedAt) AS changeDay",
        "if(title IS NULL, 1L, 0L) AS withoutTitle",
        f"if(landedAt - changedAt > INTERVAL {late_after_hours:d} HOURS, 1L, 0L) AS lateUpdates",
        "landedAt AS lastLandedAt",
    )
    agg_exprs = [
        F.sum(name).alias(name) for name in ("updates", "withoutTitle", "lateUpdates")
    ]
    agg_exprs += [F.max(name).alias(name) for name in ("lastLandedAt", RUN_NUMBER)]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = (
            batch_df.withColumn(RUN_NUMBER, lit(batch_id + 1))
            .groupBy("changeDay")
            .agg(*agg_exprs)
        )
        if batch_id > 0:
            table.restore()
            # On a retry, keep the stored daily totals, which already include this batch.
            daily_df = daily_df.unionByName(table.read()).repartition("changeDay")
            daily_df = deduplicate_by_key(
                daily_df,
                ["changeDay", RUN_NUMBER],
                [desc_nulls_last("updates")],
                tie_break=[],
            )
            daily_df = daily_df.groupBy("changeDay").agg(*agg_exprs)
        table.replace(daily_df)

    return options.start(
        deduplicate_stream(metrics_df).selectExpr("*", "1L AS updates"), write_batch
    )


def start_top_directors(
    warehouse: Warehouse, table: Table, changes: DataFrame, options: StreamOptions
) -> StreamingQuery:
    """Merge catalog changes into silver and overwrite ``table`` with the catalog's top directors.

    The first batch counts all movies into an auxiliary table. Later batches update only the
    directors who gain or lose titles, before merging those titles. Each count records its batch,
    so retries are idempotent. This stream must be the only writer to the silver titles table.
    """
    titles_table = warehouse.silver_titles
    counts_table = warehouse.keyed_table("gold", f"{table.table}_counts", ["director"])

    def get_director_credits(listings_df: DataFrame, sign: int) -> DataFrame:
        movies_df = filter_by_category(listings_df, "type", MOVIE).filter(
            "primaryDirector IS NOT NULL"
        )
        return movies_df.selectExpr(
            "primaryDirector AS director", f"{sign}L AS totalMovies"
        )

    def sum_by_director(df: DataFrame, batch_id: int) -> DataFrame:
        totals_df = df.groupBy("director").agg(
            F.sum("totalMovies").alias("totalMovies")
        )
        return totals_df.withColumn(RUN_NUMBER, lit(batch_id + 1))

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = silver.parse_titles(batch_df, warehouse.rules)
        before_df = materialize(titles_table.rows_with_keys(updates_df))
        after_df = silver.current_listings(
            before_df.unionByName(updates_df, True), titles_table.keys
        )
        deltas_df = sum_by_director(
            get_director_credits(after_df, 1).union(
                get_director_credits(before_df, -1)
            ),
            batch_id,
        )
        deltas_df = materialize(deltas_df.filter("totalMovies <> 0"))
        existing_df = counts_table.rows_with_keys(deltas_df)
        applied_df = existing_df.filter(f"{RUN_NUMBER} > {batch_id}")
        counts_table.change(
            sum_by_director(existing_df.unionByName(deltas_df), batch_id).join(
                applied_df, "director", "anti"
            )
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_incremental = (
            batch_id > 0 and counts_table.restore() and titles_table.restore()
        )
        if is_incremental:
            update_counts(batch_df, batch_id)
        silver.merge_titles(warehouse, batch_df)
        if not is_incremental:
            counts_table.replace(
                sum_by_director(get_director_credits(titles_table.read(), 1), batch_id)
            )
        ranked_df = (
            counts_table.read()
            .filter("totalMovies > 0")
            .orderBy(desc("totalMovies"), "director")
        )
        table.replace(ranked_df.limit(TOP_N).drop(RUN_NUMBER))

    return options.start(changes, write_batch)
