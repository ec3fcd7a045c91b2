"""The collaboration network, stored as a bipartite graph of people and casts.

Two people are linked by every movie they share. An edge list would be quadratic in cast size, so
the network is stored as one row per cast and person, and values propagate from people to casts
and back. A cast is bounded by its source catalog row, but a person's credits are unbounded, so
those of very prolific people are salted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, monotonically_increasing_id, sort_array

from reelmill.functions.text import list_items
from reelmill.operators.joins import salted_join
from reelmill.session import materialize, release_materialized

CREDITS_PER_SALT = 50_000

# Member pairs are only generated for casts up to this size.
MAX_SHORT_CAST_SIZE = 128


@dataclass(frozen=True)
class CreditGraph:
    """People and their credits, both materialized in shared storage.

    Attributes:
        people: ``person``; ``node``, an id assigned in name order; ``movies``; ``weight``, their
            total edge weight; ``home`` and ``homeSize``, their largest cast; ``salts``.
        credits: ``cast``, a set of directors and actors; its ``size``; ``copies``, the number of
            movies with that cast; ``salt``; and the person's ``node``, ``weight``, ``home`` and
            ``salts``.
        linked_people: The number of people with at least one edge.
        longest_cast: The size of the largest cast.
        salted: Whether any person has more than one salt.
    """

    people: DataFrame
    credits: DataFrame
    linked_people: int
    longest_cast: int
    salted: bool

    @classmethod
    def of(
        cls, movies: DataFrame, credits_per_salt: int = CREDITS_PER_SALT
    ) -> CreditGraph:
        """Build the graph from the ``director`` and ``cast`` lists of ``movies``."""
        casts = movies.groupBy(
            sort_array(list_items("director", "cast")).alias("names")
        ).count()
        casts = casts.withColumn("cast", monotonically_increasing_id())
        cast_members = materialize(
            casts.selectExpr(
                "cast", "size(names) size", "count copies", "explode(names) person"
            )
        )
        people = materialize(
            cast_members.groupBy("person")
            .agg(
                expr("sum(copies) AS movies"),
                expr("sum(copies * (size - 1)) AS weight"),
                expr("max_by(cast, size) AS home"),
                expr("max(size) AS homeSize"),
                expr(f"int(ceil(count(*) / {credits_per_salt})) AS salts"),
            )
            .orderBy("person")
            .withColumn("node", monotonically_increasing_id())
        )
        credits = materialize(
            salted_join(cast_members, people, ["person"], "movies", ["cast"])
            .drop("person", "movies", "homeSize")
            .withColumn("salt", expr("pmod(hash(cast), salts)"))
        )
        release_materialized(cast_members)
        summary = people.selectExpr(
            "count_if(weight > 0)",
            "coalesce(max(homeSize), 0)",
            "count_if(salts > 1) > 0",
        )
        return cls(people, credits, *summary.first())

    @property
    def person_key(self) -> list[str]:
        """The key columns that partition a person's credits into groups of bounded size."""
        return ["node", "salt"] if self.salted else ["node"]

    def credits_with(self, values: DataFrame) -> DataFrame:
        """Inner-join credits to per-person ``values``, which must have ``node`` and ``salts``."""
        if self.salted:
            values = values.selectExpr("*", "explode(sequence(0, salts - 1)) AS salt")
        return self.credits.join(values.drop("salts"), self.person_key)


@dataclass(frozen=True)
class MembershipGroups:
    """Groups of people who are in exactly the same long casts and can be processed as a unit.

    For example, two partially overlapping casts form three groups, regardless of their size.

    Attributes:
        members: One row per ``node`` in a long cast, with its group id (``troupe``) and its number
            of movies from those casts (``own``).
        credits: One row per group (``troupe``) and long ``cast``, with the group's size
            (``people``) and its largest cast (``home``).
    """

    members: DataFrame
    credits: DataFrame

    @classmethod
    def of(cls, graph: CreditGraph, max_short_cast_size: int) -> MembershipGroups:
        """Build the groups for casts with more than ``max_short_cast_size`` people."""
        long_cast_credits = graph.credits.filter(f"size > {max_short_cast_size}")
        # Identify each person's set of casts by two 64-bit checksums to avoid collecting it.
        checksums = [
            expr(f"bit_xor(xxhash64(cast, {seed})) AS sum{seed}") for seed in (1, 2)
        ]
        signatures = long_cast_credits.groupBy("node").agg(
            *checksums, F.sum("copies").alias("own")
        )
        group_aggs = F.min("node").alias("troupe"), count("*").alias("people")
        groups = materialize(signatures.groupBy("sum1", "sum2").agg(*group_aggs))
        members = salted_join(signatures, groups, ["sum1", "sum2"], "people", ["node"])
        credits = long_cast_credits.join(groups, expr("node = troupe"))
        result = cls(
            materialize(members.select("node", "troupe", "own")),
            materialize(credits.select("troupe", "cast", "people", "home")),
        )
        release_materialized(groups)
        return result


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    iterations: int,
    store_every: int,
) -> DataFrame:
    """Apply ``step`` repeatedly, materializing periodically to limit plan size and retry cost."""
    materialized: list[DataFrame] = []
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % store_every == 0 or iteration == iterations:
            state = materialize(state)
            release_materialized(*materialized)
            materialized = [state]
    return state
