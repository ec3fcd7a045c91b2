"""Change feed for movies and version history for listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    equal_null,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from reelmill.functions.parsing import epoch_seconds
from reelmill.operators.joins import lookup_join
from reelmill.operators.ordered import (
    ROWS_PER_SLICE,
    next_value,
    previous_value,
    running_total,
    materialize_if_sliced,
    with_range_slices,
)
from reelmill.plans.gold import ENRICHED_COLUMNS
from reelmill.plans.silver import FILM_KEY, TITLE_KEY

TRACKED_COLUMNS = ("director", "rating", "duration")


def build_change_feed(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two gold snapshots and return inserted movies and updates to enriched columns."""
    old_values = old_df.select(*FILM_KEY, struct(*ENRICHED_COLUMNS).alias("old"))
    joined = lookup_join(
        new_df.select(*FILM_KEY, *ENRICHED_COLUMNS), old_values, FILM_KEY
    )
    changed_cols = [
        when(~equal_null(name, f"old.{name}"), lit(name))
        for name in sorted(ENRICHED_COLUMNS)
    ]
    is_new = isnull("old")
    return joined.select(
        *FILM_KEY,
        when(is_new, "insert").otherwise("update").alias("changeType"),
        when(~is_new, concat_ws(",", *changed_cols)).alias("changedColumns"),
        col("old.imdbRating").alias("oldRating"),
        col("imdbRating").alias("newRating"),
        col("old.director").alias("oldDirector"),
        col("director").alias("newDirector"),
    ).filter("changeType = 'insert' OR changedColumns <> ''")


def build_version_history(
    updates: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Build an SCD Type 2 history of each listing's tracked columns from typed updates.

    Versions are ordered by ``changedAt``; ties resolve to the highest ``updateId``.
    Frequently updated listings are spread across tasks to avoid skew.
    """
    valid_updates = updates.dropna(subset=["title", "changedAt"]).select(
        *TITLE_KEY, "changedAt", "updateId", struct(*TRACKED_COLUMNS).alias("state")
    )
    valid_updates = with_range_slices(
        valid_updates, epoch_seconds("changedAt"), rows_per_slice
    )
    changes = valid_updates.groupBy(
        *valid_updates.drop("updateId", "state").columns
    ).agg(
        F.max("updateId").alias("updateId"), max_by("state", "updateId").alias("state")
    )
    changes = previous_value(
        materialize_if_sliced(changes), TITLE_KEY, "changedAt", col("state"), "before"
    )
    versions = materialize_if_sliced(
        changes.filter("NOT state <=> before").drop("before")
    )
    versions = running_total(versions, TITLE_KEY, "changedAt", lit(1), "versionNumber")
    versions = next_value(versions, TITLE_KEY, "changedAt", col("changedAt"), "validTo")
    return versions.select(
        *TITLE_KEY,
        col("versionNumber").cast("int"),
        "state.*",
        "updateId",
        col("changedAt").alias("validFrom"),
        "validTo",
    )
