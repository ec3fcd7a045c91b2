"""Sharding by best-fit-decreasing bin packing, with duplicate texts kept in the same shard.

Best fit treats groups of equal size as interchangeable, so it only needs a histogram of sizes.
Sizes are rounded up to :data:`SIZE_BITS` significant bits, which leaves at most 2,048 sizes per
power of two and about 100,000 for any corpus. The packing is planned on that histogram as ranges,
such as "groups 0 to 16 of size 900 go to shard 3". Spark ranks the groups and joins them to the
ranges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from reelmill.functions.names import quoted
from reelmill.llm.balanced_tree import BalancedTree
from reelmill.llm.corpus import select_texts_with_row
from reelmill.llm.runtime import store
from reelmill.operators.joins import salted_join
from reelmill.session import release_materialized

# Per-document overhead in a shard, for the id and length.
RECORD_BYTES = 16
SIZE_BITS = 12
ROWS_PER_SLICE = 1_000_000
MIN_SLICES = 64
RANKS_PER_KEY = 1024

_OUTPUT_COLUMNS = ("doc_id", "size", "shard", "slot")


class ShardAssignment(NamedTuple):
    """A range of ``count`` equal-sized groups starting at rank ``first``, assigned to ``shard``."""

    size: int
    first: int
    count: int
    shard: int


def assign_shards(
    docs: DataFrame,
    shards: int | None = None,
    capacity: int | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``shard`` and ``slot`` within that shard.

    Pass either ``capacity`` in bytes, to use as few shards as best fit allows, or ``shards``, to
    get that many shards of near-equal size. A row's size is its UTF-8 length plus
    :data:`RECORD_BYTES`. Duplicate texts (null counts as empty) form a group that is never split,
    and a group larger than the capacity gets its own shard. If there are too few groups, some
    shards stay empty.

    Shards and slots are zero-based, and slots are consecutive. Every row gets a slot, even if its
    id is null or duplicated. Ties are broken by content, never by input order. The ``carry``
    columns are passed through unless their names collide with an output column. Other columns are
    ignored, and empty input returns no rows.
    """
    if (shards is None) == (capacity is None) or (shards or capacity or 0) < 1:
        raise ValueError(
            "Give a positive number of shards or a positive capacity, not both"
        )
    carry_cols = [quoted(name) for name in carry if name.lower() not in _OUTPUT_COLUMNS]
    hashed_docs = store(
        select_texts_with_row(docs).selectExpr(
            "doc_id",
            "unhex(sha2(text, 256)) AS digest",
            f"octet_length(text) + {RECORD_BYTES}L AS size",
            *(f"row.{name} AS carried{i}" for i, name in enumerate(carry_cols)),
        )
    )
    num_slices = max(MIN_SLICES, math.ceil(hashed_docs.count() / ROWS_PER_SLICE))
    group_shards = _assign_groups_to_shards(hashed_docs, shards, capacity, num_slices)
    assigned = salted_join(hashed_docs, group_shards, ["digest"], "members", ["doc_id"])
    ranked = _rank_within_key(
        assigned, "shard", "doc_id, digest", num_slices
    ).withColumnRenamed("rank", "slot")
    return ranked.selectExpr(
        *_OUTPUT_COLUMNS,
        *(f"carried{i} AS {name}" for i, name in enumerate(carry_cols)),
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    shards: int | None = None,
    capacity: int | None = None,
) -> None:
    """Write the documents as Parquet under ``<output_dir>/shard=<n>``, each file sorted by slot."""
    assigned = assign_shards(docs, shards, capacity, carry=docs.columns)
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def best_fit_decreasing(
    histogram: Sequence[tuple[int, int]], capacity: int, max_shards: int | None = None
) -> Iterator[ShardAssignment]:
    """Assign each group in a ``(size, count)`` histogram to the fullest shard that fits it.

    If none fits, a new shard is opened. Once ``max_shards`` is reached, the shard with the most
    free space is overfilled instead.
    """
    shards_by_free_space = BalancedTree()
    num_shards = 0
    for size, count in sorted(histogram, reverse=True):
        first = 0
        while first < count:
            best_fit = shards_by_free_space.ceiling((size, 0))
            if best_fit or num_shards == max_shards:
                free_space, shard = best_fit or shards_by_free_space.largest()
                shards_by_free_space.remove((free_space, shard))
            else:
                free_space = capacity
                shard = num_shards
                num_shards = num_shards + 1
            # Assign in bulk: this shard remains the best fit for this size until it is full.
            num_assigned = min(count - first, max(1, free_space // size))
            shards_by_free_space.add((free_space - num_assigned * size, shard))
            yield ShardAssignment(size, first, num_assigned, shard)
            first += num_assigned


def balanced_capacity(histogram: Sequence[tuple[int, int]], shards: int) -> int:
    """Return the mean size of the remaining shards once groups above that mean get their own."""
    total = sum(size * count for size, count in histogram)
    for size, count in sorted(histogram, reverse=True):
        if size * shards <= total or count >= shards:
            break
        total = total - size * count
        shards = shards - count
    return max(1, -(-total // shards))


def _assign_groups_to_shards(
    hashed_docs: DataFrame, shards: int | None, capacity: int | None, num_slices: int
) -> DataFrame:
    step = f"shiftleft(1L, greatest(length(bin(sum(size))) - {SIZE_BITS}, 0))"
    rounded_size = expr(f"(sum(size) + {step} - 1) div {step} * {step} AS size")
    groups = store(
        hashed_docs.groupBy("digest").agg(rounded_size, F.count("*").alias("members"))
    )
    histogram = [tuple(row) for row in groups.groupBy("size").count().collect()]
    plan = best_fit_decreasing(
        histogram, capacity or balanced_capacity(histogram, shards), shards
    )
    schema = pa.schema(dict.fromkeys(ShardAssignment._fields, pa.int64()))
    assignments = hashed_docs.sparkSession.createDataFrame(
        pa.Table.from_pylist([assignment._asdict() for assignment in plan], schema)
    )
    rank_buckets = (
        f"sequence(first div {RANKS_PER_KEY}, (first + count - 1) div {RANKS_PER_KEY})"
    )
    group_shards = store(
        _rank_within_key(groups, "size", "digest", num_slices)
        .withColumn("stretch", expr(f"rank div {RANKS_PER_KEY}"))
        .join(
            assignments.withColumn("stretch", expr(f"explode({rank_buckets})")),
            ["size", "stretch"],
        )
        .filter("rank >= first AND rank < first + count")
        .selectExpr("digest", "members", "int(shard) AS shard")
    )
    release_materialized(groups)
    return group_shards


def _rank_within_key(
    df: DataFrame, key: str, order_by: str, num_slices: int
) -> DataFrame:
    """Add a consecutive, zero-based ``rank`` per key, salting keys to spread them across tasks."""
    salted = df.withColumn("slice", expr(f"pmod(xxhash64({order_by}), {num_slices})"))
    offset_expr = (
        f"sum(count) OVER (PARTITION BY {key} ORDER BY slice) - count AS before"
    )
    offsets = salted.groupBy(key, "slice").count().selectExpr(key, "slice", offset_expr)
    rank = expr(
        f"before + row_number() OVER (PARTITION BY {key}, slice ORDER BY {order_by}) - 1"
    )
    return (
        salted.join(offsets, [key, "slice"])
        .withColumn("rank", rank)
        .drop("slice", "before")
    )
