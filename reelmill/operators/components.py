"""Connected components using iterative graph contraction.

Each step assigns every node to the node with the smallest hash among itself and its neighbours,
then rewrites the edges between the resulting groups. A new hash seed shrinks any graph by a
constant factor on average, so even a long chain takes a logarithmic number of ever smaller steps
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, explode, expr, lit, min_by, xxhash64

from reelmill.operators.joins import lookup_join
from reelmill.session import materialize, release_materialized

# Reusing a seed merges a group into its minimum-hash node, so star graphs contract in two steps.
STEPS_PER_HASH = 4
LINKS_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given undirected edges as two id columns.

    A component is identified by one of its nodes. Nodes with only self-loops are omitted.
    The result is materialized, and the intermediate directories are released.
    """
    edges = materialize(edges.toDF("a", "b").filter("a <> b"))
    edge_count = initial_edge_count = edges.count()
    mappings: list[DataFrame] = []
    while edge_count or not mappings:
        groups = _coalesce_and_materialize(
            _assign_groups(edges, len(mappings) // STEPS_PER_HASH), edge_count
        )
        mappings.append(groups)
        previous_edges = edges
        edges = _coalesce_and_materialize(_contract_edges(edges, groups), edge_count)
        release_materialized(previous_edges)
        edge_count = edges.count()

    components = mappings[-1]
    for groups in reversed(mappings[:-1]):
        joined = lookup_join(
            groups, components.toDF("component", "merged"), ["component"]
        )
        components = joined.select(
            "node", coalesce("merged", "component").alias("component")
        )
    components = _coalesce_and_materialize(components, initial_edge_count)
    release_materialized(edges, *mappings)
    return components


def _assign_groups(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node = expr(
        f"if(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS choice"
    )
    return (
        edges.select(explode(array("a", "b")).alias("node"), min_hash_node)
        .groupBy("node")
        .agg(min_by("choice", xxhash64("choice", lit(seed))).alias("component"))
    )


def _contract_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    mapped_edges = edges.join(groups.toDF("a", "one"), "a").join(
        groups.toDF("b", "other"), "b"
    )
    cross_edges = mapped_edges.filter("one <> other")
    return cross_edges.selectExpr(
        "least(one, other) AS a", "greatest(one, other) AS b"
    ).distinct()


def _coalesce_and_materialize(df: DataFrame, edge_count: int) -> DataFrame:
    return materialize(df.coalesce(max(1, math.ceil(edge_count / LINKS_PER_TASK))))
