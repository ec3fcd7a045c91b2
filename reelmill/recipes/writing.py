"""Recipes for writing tables. Each returns the table's contents after the write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators.dedupe import desc_nulls_last
from reelmill.plans import silver, views
from reelmill.plans.silver import FILM_KEY
from reelmill.sources.deliveries import load, split_by_arrival
from reelmill.sources.merge import upsert
from reelmill.warehouse import Warehouse


def listings_replaced_by_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial export, then overwrite its data and schema with the catalog updates."""
    table = Warehouse.scratch(spark).bronze_titles
    table.replace(load(spark, data_dir, "title_rows"))
    table.replace(load(spark, data_dir, "title_updates"))
    return table.read()


def ratings_appended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's records to a table in two batches, split by export time."""
    table = Warehouse.scratch(spark).bronze_ratings
    for batch_df in split_by_arrival(
        load(spark, data_dir, "rating_rows"), "exported_at"
    ):
        table.append(batch_df)
    return table.read()


def listings_with_changes_appended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use schema evolution to append updates that omit one column and add four new ones."""
    table = Warehouse.scratch(spark).bronze_titles
    table.replace(load(spark, data_dir, "title_rows"))
    table.append(load(spark, data_dir, "title_updates"), merge_schema=True)
    return table.read()


def latest_rating_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed in batches, keeping the most recently exported record for each film."""
    table = Warehouse.scratch(spark).keyed_table("silver", "latest_ratings", FILM_KEY)
    columns = (*FILM_KEY, "recordId", "imdbRating", "imdbVotes", "exportedAt")
    order_by = [desc_nulls_last("exportedAt"), desc_nulls_last("recordId")]
    for batch_df in split_by_arrival(
        views.ratings(spark, data_dir).select(*columns), "exportedAt"
    ):
        upsert(table, batch_df, order_by)
    return table.read().select(*columns)


def restored_silver_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop a partitioned table from the metastore, then re-register it from its data files."""
    table = Warehouse.scratch(spark).silver_ratings
    table.replace(views.ratings(spark, data_dir), "fileYear")
    table.unregister()
    table.register()
    return table.read().select(*silver.RATING_COLUMNS)
