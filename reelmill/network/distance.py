"""Degrees of separation using breadth-first search over the credit graph."""

from __future__ import annotations

from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from reelmill.network.graph import CreditGraph
from reelmill.session import materialize, release_materialized

# Interval, in BFS levels, at which the credits of visited nodes are pruned.
LEVELS_PER_CHECK = 8


def compute_degrees_of_separation(graph: CreditGraph) -> DataFrame:
    """Return each person's hop distance from the person with most movies; null if unreachable."""
    most_prolific = graph.people.orderBy(desc("movies"), "person").take(1)
    origin = lit(most_prolific[0].person if most_prolific else None).cast("string")
    start = graph.people.filter(col("person") == origin).selectExpr(
        "node", "salts", "0 distance"
    )
    return graph.people.join(
        _compute_shortest_distances(graph, start), "node", "left"
    ).select("person", origin.alias("origin"), "movies", "distance")


def _compute_shortest_distances(graph: CreditGraph, start: DataFrame) -> DataFrame:
    previous = frontier = visited = start
    materialized: list[DataFrame] = []
    for distance in count(1):
        casts = graph.credits_with(frontier).selectExpr("cast").distinct()
        neighbours = graph.credits.join(casts, "cast", "left_semi").selectExpr(
            "node", "salts"
        )
        # Edges are undirected, so any visited neighbour must be in the last two levels.
        unvisited = neighbours.distinct().join(
            frontier.union(previous), "node", "left_anti"
        )
        previous = frontier
        frontier = materialize(unvisited.withColumn("distance", lit(distance)))
        if frontier.isEmpty():
            distances = materialize(visited.drop("salts"))
            release_materialized(frontier, *materialized)
            return distances
        if distance % LEVELS_PER_CHECK == 0:
            visited = materialize(visited)
            graph = replace(
                graph, credits=materialize(graph.credits.join(visited, "node", "anti"))
            )
            release_materialized(*materialized)
            previous = frontier
            materialized = [visited, graph.credits]
        materialized.append(frontier)
        visited = visited.union(frontier)
