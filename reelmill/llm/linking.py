"""Cluster similar items into connected components, given that every similar pair shares a bucket.

Near-duplicates produce buckets with thousands of members, too many to compare pairwise. Most pairs
can be skipped, since only the components are needed. Each member of a hot bucket is first compared
with a single pivot. Members left outside the bucket's largest component are then compared with all
members of other components. Every skipped pair is already connected, so no match is lost.
Hot buckets are split into tiles at every stage, so no single task processes a whole one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, coalesce, col, expr

from reelmill.llm.runtime import store
from reelmill.operators.components import connected_components
from reelmill.operators.joins import lookup_join, salted_join
from reelmill.session import release_materialized

TILE_MEMBERS = 256
# Broadcast up to this many hot buckets (12 MB) to avoid two shuffles of all members.
MAX_BROADCAST_BUCKETS = 500_000

_PAIR_COLUMNS = (
    "least(one.node, other.node) AS a",
    "greatest(one.node, other.node) AS b",
    "tile",
)
_EXPLODE_SLICES = "explode(sequence(0, slices - 1)) AS slice"


def linked_groups(
    members: DataFrame,
    prefilter: str,
    verify_pairs: Callable[[DataFrame], DataFrame],
    few: int,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Return each matched ``node`` with its ``component``, identified by one of its nodes.

    Args:
        members: Rows of ``bucket`` and an ``item`` struct with a ``node`` field. The maximum
            item in each bucket is used as its pivot.
        prefilter: A cheap SQL predicate on items ``one`` and ``other`` that all matches satisfy.
        verify_pairs: Takes candidates (``a``, ``b``, ``tile``) and returns matches (``a``, ``b``).
        few: Maximum bucket size to compare pairwise, without a pivot. It doesn't affect the result.
        pairs: Extra candidate pairs to verify, with ``a`` less than ``b``. Duplicates are allowed.
    """
    bucket_sizes = members.groupBy("bucket").count().filter(f"count > {few}")
    hot_buckets = store(
        bucket_sizes.withColumn("slices", ceil(col("count") / TILE_MEMBERS))
    )
    if hot_buckets.count() <= MAX_BROADCAST_BUCKETS:
        with_size = members.join(broadcast(hot_buckets), "bucket", "left")
    else:
        with_size = salted_join(
            members, hot_buckets, ["bucket"], "count", ["item"], "left"
        )
    hot_members = store(
        with_size.filter("count IS NOT NULL").selectExpr(
            "bucket", "item", "slices", "pmod(xxhash64(item.node), slices) AS slice"
        )
    )
    candidates = _small_bucket_pairs(with_size.filter("count IS NULL")).union(
        _pivot_pairs(hot_members)
    )
    initial_pairs = store(_distinct_pairs(candidates, prefilter, pairs))
    components = _build_groups(verify_pairs(initial_pairs))

    with_component = store(
        hot_members.join(components, expr("item.node = node"), "left").select(
            *hot_members.columns, coalesce("component", "item.node").alias("component")
        )
    )
    remaining_pairs = store(
        _distinct_pairs(_cross_group_pairs(with_component), prefilter).join(
            initial_pairs, ["a", "b"], "anti"
        )
    )
    release_materialized(hot_buckets, hot_members, initial_pairs, with_component)
    if remaining_pairs.count():
        components = _merge_groups(components, verify_pairs(remaining_pairs))
    release_materialized(remaining_pairs)
    return components


def ends_of(pairs: DataFrame) -> DataFrame:
    """Return each endpoint ``node`` once per ``tile``. A node has few pairs within a tile."""
    return pairs.selectExpr("explode(array(a, b)) AS node", "tile").distinct()


def join_endpoint_values(
    pairs: DataFrame, endpoints: DataFrame, value: str, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Join both endpoints' ``value`` as ``one`` and ``other``, requiring equal ``extra_keys``."""
    left = endpoints.selectExpr("node AS a", "tile", *extra_keys, f"{value} AS one")
    right = endpoints.selectExpr("node AS b", "tile", *extra_keys, f"{value} AS other")
    return pairs.join(left, ["a", "tile"]).join(right, ["b", "tile", *extra_keys])


def _small_bucket_pairs(members: DataFrame) -> DataFrame:
    left, right = (
        members.selectExpr("bucket", f"item AS {alias}") for alias in ("one", "other")
    )
    joined = left.join(right, "bucket").filter("one.node < other.node")
    return joined.selectExpr("one", "other", "0L AS tile")


def _pivot_pairs(hot_members: DataFrame) -> DataFrame:
    pivots = hot_members.groupBy("bucket", "slices").agg(F.max("item").alias("other"))
    joined = hot_members.join(
        pivots.selectExpr("bucket", "other", _EXPLODE_SLICES), ["bucket", "slice"]
    )
    return joined.filter("item.node <> other.node").selectExpr(
        "item AS one", "other", "slice AS tile"
    )


def _cross_group_pairs(members: DataFrame) -> DataFrame:
    """Pair members outside a bucket's largest component with members of its other components."""
    split_buckets = (
        members.groupBy("bucket", "slices", "component")
        .count()
        .groupBy("bucket", "slices")
        .agg(
            expr("max(struct(count, component)).component AS home"),
            expr(f"ceil((sum(count) - max(count)) / {TILE_MEMBERS}) AS bands"),
        )
        .filter("bands > 0")
        .selectExpr("bucket", "home", "bands", _EXPLODE_SLICES)
    )
    split_members = members.join(split_buckets, ["bucket", "slice"])
    outliers = split_members.filter("component <> home").selectExpr(
        "bucket",
        "item AS one",
        "component AS own",
        _EXPLODE_SLICES,
        "pmod(xxhash64(item.node), bands) AS band",
    )
    replicated_members = split_members.selectExpr(
        "bucket",
        "item AS other",
        "component",
        "home",
        "slice",
        "explode(sequence(0, bands - 1)) AS band",
    )
    joined = outliers.join(replicated_members, ["bucket", "slice", "band"])
    cross_pairs = joined.filter("component = home OR component < own")
    return cross_pairs.selectExpr("one", "other", "shiftleft(band, 32) + slice AS tile")


def _distinct_pairs(
    pairs: DataFrame, prefilter: str, extra_pairs: DataFrame | None = None
) -> DataFrame:
    node_pairs = pairs.filter(prefilter).selectExpr(*_PAIR_COLUMNS)
    if extra_pairs is not None:
        node_pairs = node_pairs.union(extra_pairs.selectExpr("a", "b", "0L AS tile"))
    return node_pairs.groupBy("a", "b").agg(F.max("tile").alias("tile"))


def _build_groups(edges: DataFrame) -> DataFrame:
    materialized_edges = store(edges)
    components = connected_components(materialized_edges)
    release_materialized(materialized_edges)
    return components


def _merge_groups(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge ``components`` connected by new ``edges``, iterating only over the contracted graph."""
    for endpoint in ("a", "b"):
        with_component = edges.join(
            components.toDF(endpoint, "known"), endpoint, "left"
        )
        edges = with_component.withColumn(endpoint, coalesce("known", endpoint)).select(
            "a", "b"
        )
    component_mapping = _build_groups(edges)
    remapped = lookup_join(
        components, component_mapping.toDF("component", "merged"), ["component"]
    )
    existing_nodes = remapped.selectExpr(
        "node", "coalesce(merged, component) AS component"
    )
    merged = store(
        existing_nodes.union(component_mapping.join(components, "node", "anti"))
    )
    release_materialized(components, component_mapping)
    return merged
