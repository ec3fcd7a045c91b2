"""Centrality metrics for people in the collaboration network."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelmill.executors import map_blocks
from reelmill.network.graph import (
    MAX_SHORT_CAST_SIZE,
    CreditGraph,
    MembershipGroups,
    iterate,
)
from reelmill.operators.joins import salted_join
from reelmill.ragged import list_array, run_bounds, values_of
from reelmill.session import materialize, release_materialized

CREDITS_PER_BLOCK = 250_000

_MESSAGE_SCHEMA = "block int, peer int, amounts array<double>"
_CAST_BLOCK_SCHEMA = "block int, seats array<int>, sizes array<int>, copies array<long>"
_PEOPLE_BLOCK_SCHEMA = (
    "block int, seats array<int>, nodes array<long>, weights array<long>, "
    "peers array<int>, bounds array<long>"
)


def page_rank(
    graph: CreditGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each non-isolated ``node``; scores sum to 1.

    Each person sends a rank contribution to each of their casts and receives those of the other
    members. People and casts are hash-partitioned into blocks of bounded size. In each iteration,
    a people block and a cast block exchange one array in each direction, with one value per shared
    person. Both blocks use the same ordering, so node ids are not shuffled.
    """
    uniform_score = 1 / max(graph.linked_people, 1)
    people, casts = _build_blocks(graph)

    def compute_scores(block: dict[str, np.ndarray], messages: pa.Table) -> np.ndarray:
        if not messages.num_rows:
            return np.full(len(block["nodes"]), uniform_score)
        amounts, _ = values_of(messages.sort_by("peer")["amounts"])
        return (1 - damping) * uniform_score + damping * np.bincount(
            block["seats"], amounts
        )

    def send_contributions(layout: pa.Table, messages: pa.Table) -> pa.Table:
        block = _unpack_block(layout)
        contributions = compute_scores(block, messages) / block["weights"]
        return _build_messages(
            layout, block["peers"], contributions[block["seats"]], block["bounds"]
        )

    def build_score_table(layout: pa.Table, messages: pa.Table) -> pa.Table:
        block = _unpack_block(layout)
        return pa.table(
            {"node": block["nodes"], "score": compute_scores(block, messages)}
        )

    def propagate_ranks(messages: DataFrame) -> DataFrame:
        contributions = map_blocks(
            people, messages, send_contributions, _MESSAGE_SCHEMA
        )
        return map_blocks(
            casts, contributions, _compute_rank_contributions, _MESSAGE_SCHEMA
        )

    empty_messages = people.selectExpr(
        "block", "block AS peer", "array(0D) AS amounts"
    ).limit(0)
    messages = iterate(empty_messages, propagate_ranks, iterations, store_every=4)
    scores = materialize(
        map_blocks(people, messages, build_score_table, "node long, score double")
    )
    release_materialized(people, casts, messages)
    return scores


def count_collaborators(
    graph: CreditGraph, short_cast: int = MAX_SHORT_CAST_SIZE
) -> DataFrame:
    """Count each person's distinct ``collaborators``.

    A person's largest cast is counted from its size alone. Their other long casts contribute whole
    membership groups, computed once per group. Individual pairs are only generated for short casts.
    """
    short_cast_credits = graph.credits.filter(f"size <= {short_cast}")
    pairs = _find_pairs_outside_largest_cast(short_cast_credits, graph.credits, "node")
    people = graph.people.withColumn("distant", lit(0))
    if graph.longest_cast > short_cast:
        groups = MembershipGroups.of(graph, short_cast)
        group_pairs = _find_pairs_outside_largest_cast(
            groups.credits, groups.credits, "troupe"
        )
        sizes = groups.credits.filter("cast = home").select("troupe", "people")
        group_counts = (
            group_pairs.join(sizes.toDF("other", "theirs"), "other")
            .groupBy("troupe")
            .sum("theirs")
        )
        totals = group_counts.toDF("troupe", "distant").join(sizes, "troupe")
        long_cast_counts = salted_join(
            groups.members, totals, ["troupe"], "people", ["node"]
        )
        people = graph.people.join(long_cast_counts, "node", "left")
        pairs = (
            pairs.join(groups.members, "node", "left")
            .join(
                groups.members.selectExpr("node AS other", "troupe AS theirs"),
                "other",
                "left",
            )
            .join(
                group_pairs.toDF("troupe", "theirs"), ["troupe", "theirs"], "left_anti"
            )
        )
    total_expr = (
        "homeSize - 1 + coalesce(distant, 0) + coalesce(count, 0) AS collaborators"
    )
    counts = people.join(pairs.groupBy("node").count(), "node", "left")
    return counts.selectExpr("node", "person", total_expr)


def influence(graph: CreditGraph) -> DataFrame:
    """Return the collaborator count and PageRank of each non-isolated person."""
    return count_collaborators(graph).join(page_rank(graph), "node").drop("node")


def _build_blocks(graph: CreditGraph) -> tuple[DataFrame, DataFrame]:
    """Partition people and casts into blocks, each stored as one row of arrays."""
    linked = graph.credits.filter("size > 1")
    num_blocks = max(1, math.ceil(linked.count() / CREDITS_PER_BLOCK))
    node_block, cast_block = (
        f"int(pmod(xxhash64({key}), {num_blocks}))" for key in ("node", "cast")
    )
    node_block_col = f"{node_block} AS block"
    cast_block_col = f"{cast_block} AS block"
    weights = graph.people.filter("weight > 0").selectExpr(
        node_block_col, "node", "weight"
    )
    routes = linked.selectExpr(
        node_block_col, f"{cast_block} AS peer", "node"
    ).distinct()
    movie_counts = linked.selectExpr(cast_block_col, "cast", "copies").distinct()
    credits = linked.selectExpr(cast_block_col, f"{node_block} AS peer", "node", "cast")
    return (
        materialize(
            map_blocks(weights, routes, _build_people_block, _PEOPLE_BLOCK_SCHEMA)
        ),
        materialize(
            map_blocks(movie_counts, credits, _build_cast_block, _CAST_BLOCK_SCHEMA)
        ),
    )


def _build_people_block(people: pa.Table, routes: pa.Table) -> pa.Table:
    """Build a people block; ``seats`` maps each message value to an index into ``nodes``."""
    people = people.sort_by("node")
    routes = _sort_in_message_order(routes)
    nodes = people["node"].to_numpy()
    peers = routes["peer"].to_numpy()
    node_indices = np.searchsorted(nodes, routes["node"].to_numpy()).astype(np.int32)
    weights = people["weight"].to_numpy()
    offsets = run_bounds(peers)
    return _pack_block(
        people,
        seats=node_indices,
        nodes=nodes,
        weights=weights,
        peers=peers[offsets[:-1]],
        bounds=offsets,
    )


def _build_cast_block(casts: pa.Table, credits: pa.Table) -> pa.Table:
    """Build a cast block; ``seats`` holds each member's message value index, ordered by cast."""
    credits = _sort_in_message_order(credits)
    nodes = credits["node"].to_numpy()
    cast_ids = credits["cast"].to_numpy()
    message_indices = np.cumsum(np.diff(nodes, prepend=nodes[0]) != 0, dtype=np.int32)
    order = np.argsort(cast_ids, kind="stable")
    sizes = np.diff(run_bounds(cast_ids[order])).astype(np.int32)
    movie_counts = casts.sort_by("cast")["copies"].to_numpy()
    return _pack_block(
        casts, seats=message_indices[order], sizes=sizes, copies=movie_counts
    )


def _compute_rank_contributions(layout: pa.Table, paid: pa.Table) -> pa.Table:
    """Sum the rank contributions each person receives from collaborators in this cast block."""
    block = _unpack_block(layout)
    paid = paid.sort_by("peer")
    contributions, offsets = values_of(paid["amounts"])
    per_credit = contributions[block["seats"]]
    cast_indices = np.repeat(np.arange(len(block["sizes"])), block["sizes"])
    neighbour_sums = (
        np.bincount(cast_indices, per_credit)[cast_indices] - per_credit
    ) * block["copies"][cast_indices]
    amounts = np.bincount(block["seats"], neighbour_sums)
    return _build_messages(layout, paid["peer"].to_numpy(), amounts, offsets)


def _sort_in_message_order(table: pa.Table) -> pa.Table:
    return table.sort_by([("peer", "ascending"), ("node", "ascending")])


def _build_messages(
    sender: pa.Table, peers: np.ndarray, amounts: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    sender_ids = pa.repeat(sender["block"][0], len(peers))
    return pa.table(
        {"block": peers, "peer": sender_ids, "amounts": list_array(amounts, offsets)}
    )


def _pack_block(table: pa.Table, **arrays: np.ndarray) -> pa.Table:
    list_columns = {
        name: list_array(values, [0, len(values)]) for name, values in arrays.items()
    }
    return pa.table({"block": table["block"][:1], **list_columns})


def _unpack_block(layout: pa.Table) -> dict[str, np.ndarray]:
    return {
        name: values_of(layout[name])[0]
        for name in layout.column_names
        if name != "block"
    }


def _find_pairs_outside_largest_cast(
    member_credits: DataFrame, credits: DataFrame, member_col: str
) -> DataFrame:
    """Pair members with collaborators via ``member_credits`` who are not in their largest cast."""
    collaborators = credits.select("cast", col(member_col).alias("other"))
    pairs = member_credits.filter("cast <> home").join(collaborators, "cast")
    largest_cast_members = collaborators.withColumnRenamed("cast", "home")
    return (
        pairs.join(largest_cast_members, ["home", "other"], "left_anti")
        .select(member_col, "other")
        .distinct()
    )
