"""Exact top-k Jaccard similarity search that handles skewed item frequencies.

Sets that share a rare item are paired by a self-join, which yields a bounded number of pairs per
item. That join would be quadratic for common items, so overlaps of only common items use an
itemset search instead. Among sets whose intersection with a given set is exactly some itemset,
the smallest are the most similar. A frequent itemset therefore only needs to contribute its few
smallest sets as candidates, and is then extended one item at a time to find larger overlaps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    size,
    sort_array,
    struct,
)

from reelmill.operators.dedupe import desc_nulls_last, lowest, top_n_per_key
from reelmill.operators.joins import salted_join
from reelmill.session import materialize, repartition_for_fanout

CROWD = 200


def find_most_similar_sets(
    sets: DataFrame, limit: int, min_shared: int, frequency_threshold: int = CROWD
) -> DataFrame:
    """Find each set's top ``limit`` matches among sets sharing at least ``min_shared`` items.

    Expects ``id`` and ``items`` columns. Returns ``id``, ``other``, ``shared``, ``similarity`` and
    ``place``; ties go to the smaller id. Items in more than ``frequency_threshold`` sets are
    treated as common. The threshold affects only performance.
    """
    set_items = materialize(
        sets.filter(size("items") >= min_shared).select(
            "id", size("items").alias("size"), explode("items").alias("item")
        )
    )
    common_item_counts = materialize(
        set_items.groupBy("item").count().filter(col("count") > frequency_threshold)
    )
    if common_item_counts.isEmpty():
        candidate_pairs = _pair_by_rare_items(set_items.withColumn("common", array()))
    else:
        items_with_counts = salted_join(
            set_items, common_item_counts, ["item"], "count", ["id"], "left"
        )
        profiles = materialize(_build_common_item_profiles(items_with_counts))
        rare = items_with_counts.filter("count IS NULL").join(
            profiles.select("id", "common"), "id", "left"
        )
        candidate_pairs = _pair_by_rare_items(rare).union(
            _pair_by_common_itemsets(profiles, limit, min_shared, frequency_threshold)
        )
    scored_pairs = (
        candidate_pairs.groupBy("a", "b", "sizes")
        .agg(expr("int(sum(rare) + max(common)) AS shared"))
        .filter(col("shared") >= min_shared)
        .selectExpr(
            "stack(2, a, b, b, a) AS (id, other)",
            "shared",
            "shared / (sizes - shared) AS similarity",
        )
    )
    return top_n_per_key(
        scored_pairs, ["id"], [desc_nulls_last("similarity"), lowest("other")], limit
    )


def _build_common_item_profiles(items_with_counts: DataFrame) -> DataFrame:
    """Collect each set's ``common`` items in ascending order of frequency."""
    sorted_items = sort_array(collect_list(struct("count", "item")))
    return (
        items_with_counts.dropna()
        .groupBy("id", "size")
        .agg(sorted_items["item"].alias("common"))
    )


def _select_candidate_pairs(joined: DataFrame, rare: int) -> DataFrame:
    return joined.selectExpr(
        "least(x.id, y.id) AS a",
        "greatest(x.id, y.id) AS b",
        "x.size + y.size AS sizes",
        f"{rare} AS rare",
        "if(size(x.common) > 0 AND size(y.common) > 0,"
        " size(array_intersect(x.common, y.common)), 0) AS common",
    )


def _pair_by_rare_items(rare: DataFrame) -> DataFrame:
    """Return one row for each rare item that a pair of sets shares."""
    rare = repartition_for_fanout(rare, "item")
    return _select_candidate_pairs(
        rare.alias("x").join(rare.alias("y"), "item").filter("x.id < y.id"), rare=1
    )


def _pair_by_common_itemsets(
    profiles: DataFrame, limit: int, min_shared: int, frequency_threshold: int
) -> DataFrame:
    """Pair each set with every set that could be a top match on common items alone.

    Sets with identical common items are equivalent here, so only the smallest in each group are
    searched, and their candidates apply to the whole group.
    """
    profiles = profiles.filter(size("common") >= min_shared)
    representatives = materialize(_get_smallest_sets(profiles, ["common"], limit))
    candidate_ids = _find_itemset_candidates(
        representatives, limit, min_shared, frequency_threshold
    ).join(representatives, "id")
    candidate_ids = candidate_ids.select("common", "leader").distinct()
    candidates = candidate_ids.join(
        representatives.selectExpr("id AS leader", "struct(*) AS y"), "leader"
    )
    return _select_candidate_pairs(
        _join_top_candidates(profiles, candidates, "common", "y").filter(
            "x.id <> y.id"
        ),
        rare=0,
    )


def _find_itemset_candidates(
    representatives: DataFrame, limit: int, min_shared: int, frequency_threshold: int
) -> DataFrame:
    """Pair each set's ``id`` with every candidate (``leader``) of its itemsets (``team``).

    Sets containing an itemset are grouped by suffix, the items that follow the itemset. The
    candidates are the smallest sets per suffix, or the smallest overall if the itemset is
    frequent (``crowded``).
    """
    items = representatives.selectExpr(
        "id", "size", "common", "posexplode(common) AS (at, item)"
    )
    singletons = items.selectExpr(
        "id",
        "size",
        "array(item) AS team",
        "size(common) - at - 1 AS remaining",
        "md5(to_json(slice(common, at + 2, size(common)))) AS continuation",
    )
    itemsets = singletons
    for _ in range(min_shared - 1):
        itemsets = _extend_itemsets(itemsets, singletons)
    itemsets = materialize(itemsets)

    # Extend an itemset only if its distinct suffixes outnumber the subsets of the remaining items;
    # otherwise it is not worth the cost.
    is_frequent = f"count(DISTINCT continuation) > greatest({frequency_threshold}, pow(2, avg(remaining)))"
    candidate_dfs = []
    while not candidate_dfs or not itemsets.isEmpty():
        itemset_counts = itemsets.groupBy("team").agg(
            expr(f"{is_frequent} crowded"), expr("count(*) n")
        )
        frequent_itemsets = materialize(itemset_counts.filter("crowded"))
        memberships = itemsets
        itemsets = salted_join(
            itemsets, frequent_itemsets, ["team"], "n", ["id"], "left"
        )
        suffix_groups = itemsets.withColumn(
            "kind", expr("if(crowded, '', continuation)")
        )
        candidates = _get_smallest_sets(
            suffix_groups, ["team", "kind"], limit
        ).selectExpr("team", "id AS leader")
        candidate_dfs.append(
            _join_top_candidates(memberships, candidates, "team", "leader").select(
                "id", "leader"
            )
        )
        itemsets = materialize(_extend_itemsets(itemsets.filter("crowded"), singletons))
    return reduce(DataFrame.union, candidate_dfs).distinct()


def _join_top_candidates(
    sets: DataFrame, candidates: DataFrame, key: str, column: str
) -> DataFrame:
    """Join each set (aliased ``x``) to ``column`` of its key's candidates, salting hot keys."""
    candidate_lists = candidates.groupBy(key).agg(collect_list(column).alias("listed"))
    lists_with_counts = candidate_lists.join(sets.groupBy(key).count(), key)
    joined = salted_join(sets, lists_with_counts, [key], "count", ["id"])
    return joined.alias("x").withColumn(column, explode("listed"))


def _get_smallest_sets(sets: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """Return the ``limit + 1`` smallest sets per key; the extra one allows for a self-match."""
    return top_n_per_key(sets, keys, [lowest("size"), lowest("id")], limit + 1).drop(
        "place"
    )


def _extend_itemsets(itemsets: DataFrame, singletons: DataFrame) -> DataFrame:
    """Generate every one-item extension of each itemset from the later items in its set."""
    return (
        itemsets.selectExpr("id", "team AS start", "remaining AS before")
        .join(singletons, "id")
        .filter("remaining < before")
        .selectExpr(
            "id", "size", "concat(start, team) AS team", "remaining", "continuation"
        )
    )
