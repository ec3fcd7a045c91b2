"""Community detection in the collaboration network using synchronous label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from reelmill.network.graph import (
    MAX_SHORT_CAST_SIZE,
    CreditGraph,
    MembershipGroups,
    iterate,
)
from reelmill.operators.dedupe import desc_nulls_last, lowest, top_n_per_key
from reelmill.operators.joins import salted_join
from reelmill.session import materialize, release_materialized, repartition_for_fanout

_VOTER_COLUMNS = ("node", "salts", "label")


def detect_communities(
    graph: CreditGraph, iterations: int = 10, short_cast: int = MAX_SHORT_CAST_SIZE
) -> DataFrame:
    """Return each person's ``community`` and its size.

    Each person starts with their own name as a label. In each iteration they adopt the label with
    the highest total edge weight among their neighbours, with ties broken by name order. Isolated
    people keep their initial label.
    """
    groups = (
        MembershipGroups.of(graph, short_cast)
        if graph.longest_cast > short_cast
        else None
    )
    vote_counts: list[DataFrame] = []

    def propagate_labels(labels: DataFrame) -> DataFrame:
        credits = graph.credits_with(labels)
        votes = _collect_short_cast_votes(
            credits.filter(f"size <= {short_cast}"), graph.person_key
        )
        if groups:
            release_materialized(*vote_counts)
            vote_counts[:] = _count_long_cast_votes(
                credits.filter(f"size > {short_cast}"), groups
            )
            votes = _add_long_cast_votes(votes, labels, groups, *vote_counts)
        return (
            votes.groupBy("node", "salts", "choice")
            .agg(expr("sum(votes) AS votes"))
            .groupBy("node")
            .agg(
                expr("max(salts) AS salts"),
                expr("min((-votes, choice)).choice AS label"),
            )
        )

    initial_labels = graph.people.selectExpr("node", "salts", "node AS label")
    labels = iterate(
        initial_labels, propagate_labels, iterations, store_every=1 if groups else 2
    )
    if groups:
        release_materialized(groups.members, groups.credits, *vote_counts)
    members = graph.people.join(labels.drop("salts"), "node", "left").select(
        "person", coalesce("label", "node").alias("label")
    )
    names = graph.people.selectExpr("node AS label", "person AS community")
    communities = names.join(
        members.groupBy("label").agg(expr("count(*) communitySize")), "label"
    )
    return salted_join(
        members, communities, ["label"], "communitySize", ["person"]
    ).drop("label")


def _collect_short_cast_votes(credits: DataFrame, person_key: list[str]) -> DataFrame:
    """Send each member their cast's labels as one array, exploded into votes after the shuffle."""
    cast_labels = (
        repartition_for_fanout(credits, "cast")
        .groupBy("cast", "copies")
        .agg(
            expr(f"collect_list(struct({', '.join(_VOTER_COLUMNS)}, salt)) AS members")
        )
        .selectExpr("copies", "members.label AS labels", "members")
        .selectExpr("copies", "labels", "posexplode(members) AS (seat, voter)")
        .selectExpr("voter.*", "copies", "seat", "labels")
    )
    return (
        repartition_for_fanout(cast_labels, *person_key)
        .selectExpr("*", "posexplode(labels) AS (other, choice)")
        .filter("other <> seat")
        .selectExpr(*_VOTER_COLUMNS, "choice", "copies AS votes")
    )


def _count_long_cast_votes(
    credits: DataFrame, groups: MembershipGroups
) -> tuple[DataFrame, DataFrame]:
    """Count votes for each ``choice`` per long cast, and per group excluding its largest cast."""
    cast_votes = materialize(
        credits.groupBy("cast", col("label").alias("choice")).agg(
            F.sum("copies").alias("tally")
        )
    )
    other_votes = groups.credits.filter("cast <> home").join(cast_votes, "cast")
    return cast_votes, materialize(
        other_votes.groupBy("troupe", "choice").agg(F.sum("tally").alias("away"))
    )


def _add_long_cast_votes(
    votes: DataFrame,
    labels: DataFrame,
    groups: MembershipGroups,
    cast_votes: DataFrame,
    other_votes: DataFrame,
) -> DataFrame:
    """Add pre-aggregated long-cast votes without generating member pairs.

    All members of a group receive the same long-cast votes, apart from their own. A label that a
    person receives only through long casts can therefore win only if it is in the group's top two.
    Only those two are added as candidates; the group's counts are then added to every candidate.
    """
    largest_casts = groups.credits.filter("cast = home").drop("cast")
    largest_cast_votes = cast_votes.withColumnRenamed("cast", "home")

    def add_vote_totals(candidates: DataFrame) -> DataFrame:
        return (
            candidates.join(other_votes, ["troupe", "choice"], "left")
            .join(largest_cast_votes, ["home", "choice"], "left")
            .withColumn("heard", expr("coalesce(away, 0) + coalesce(tally, 0)"))
        )

    top_per_cast = top_n_per_key(
        largest_cast_votes, ["home"], [desc_nulls_last("tally"), lowest("choice")], 2
    )
    group_candidates = (
        largest_casts.join(top_per_cast, "home")
        .select("troupe", "choice")
        .union(other_votes.drop("away"))
    )
    scored = add_vote_totals(group_candidates.distinct().join(largest_casts, "troupe"))
    top_per_group = top_n_per_key(
        scored, ["troupe"], [desc_nulls_last("heard"), lowest("choice")], 2
    )
    top_labels = top_per_group.groupBy("troupe", "people", "home").agg(
        expr("collect_list(choice) slate")
    )
    members = salted_join(groups.members, top_labels, ["troupe"], "people", ["node"])
    node_candidates = labels.join(members, "node").selectExpr(
        *_VOTER_COLUMNS, "explode(slate)", "0L"
    )
    combined = (
        votes.union(node_candidates)
        .groupBy(*_VOTER_COLUMNS, "choice")
        .agg(F.sum("votes").alias("votes"))
    )
    neighbour_votes_expr = (
        "votes + heard - if(choice = label, coalesce(own, 0), 0) AS votes"
    )
    totals = add_vote_totals(combined.join(members, "node", "left"))
    return totals.selectExpr(*_VOTER_COLUMNS, "choice", neighbour_votes_expr)
