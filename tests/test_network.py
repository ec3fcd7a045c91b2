"""Check graph algorithms against Python implementations that enumerate all collaborator pairs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from reelmill.network import distance, graph, queries
from reelmill.network.communities import detect_communities
from reelmill.network.graph import CreditGraph
from reelmill.network.influence import count_collaborators, influence, page_rank
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    shuffled_bytes,
    shuffled_rows,
    sql_rows,
    list_materialized_dirs,
)


def build_adjacency(casts: list[set[str]]) -> dict[str, Counter]:
    adjacency = {person: Counter() for cast in casts for person in cast}
    for cast in casts:
        for person, neighbor in permutations(cast, 2):
            adjacency[person][neighbor] += 1
    return adjacency


def expected_influence(casts: list[set[str]]) -> list[tuple]:
    adjacency = {
        person: neighbors
        for person, neighbors in build_adjacency(casts).items()
        if neighbors
    }
    scores = {person: 1 / len(adjacency) for person in adjacency}
    for _ in range(20):
        contributions = {
            person: scores[person] / adjacency[person].total() for person in adjacency
        }
        scores = {
            person: 0.15 / len(adjacency)
            + 0.85 * sum(contributions[n] * w for n, w in neighbors.items())
            for person, neighbors in adjacency.items()
        }
    return [(person, len(adjacency[person]), score) for person, score in scores.items()]


def expected_communities(casts: list[set[str]], iterations: int = 10) -> list[tuple]:
    adjacency = build_adjacency(casts)
    labels = {person: person for person in adjacency}

    def select_label(person: str) -> str:
        label_weights = Counter()
        for neighbor, weight in adjacency[person].items():
            label_weights[labels[neighbor]] += weight
        return min(
            label_weights,
            key=lambda label: (-label_weights[label], label),
            default=person,
        )

    for _ in range(iterations):
        labels = {person: select_label(person) for person in adjacency}
    sizes = Counter(labels.values())
    return [(person, label, sizes[label]) for person, label in labels.items()]


def expected_distances(casts: list[set[str]]) -> list[tuple]:
    adjacency = build_adjacency(casts)
    movie_counts = Counter(person for cast in casts for person in cast)
    origin = min(
        movie_counts, key=lambda person: (-movie_counts[person], person), default=None
    )
    distances, queue = {origin: 0}, [origin]
    for person in queue:
        for neighbor in adjacency.get(person, {}).keys() - distances.keys():
            distances[neighbor] = distances[person] + 1
            queue.append(neighbor)
    return [
        (person, origin, count, distances.get(person))
        for person, count in movie_counts.items()
    ]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.people_influence_rank, expected_influence),
        (queries.collaboration_communities, expected_communities),
        (queries.collaboration_distance, expected_distances),
    ],
)
def test_queries_match_reference_implementations(spark, data_dir, query, expected):
    casts = defaultdict(set)
    for movie, person in sql_rows("SELECT movie, person FROM movie_credits", data_dir):
        casts[movie].add(person)
    assert_same_rows(query(spark, data_dir).collect(), expected(list(casts.values())))


@pytest.fixture(scope="module")
def casts():
    """Return casts covering skew and connectivity edge cases.

    Includes a hub node in a third of the movies, large and duplicate casts, a chain,
    a disconnected pair and an isolated node.
    """
    rng = random.Random(1)
    people = [f"person {i}" for i in range(120)]
    casts = [
        set(rng.sample(people, rng.choice([1, 2, 3, 4, 12, 25]))) for _ in range(45)
    ]
    casts = [cast | {"star"} for cast in casts[:20]] + casts[20:] + casts[40:] * 2
    chain = ["star", *(f"link {i}" for i in range(9))]
    return (
        casts + [set(pair) for pair in zip(chain, chain[1:])] + [{"x", "y"}, {"loner"}]
    )


@pytest.fixture(scope="module")
def salted_graph(spark, casts):
    movies_df = create_df(
        spark, "director string, cast string", *((None, ",".join(c)) for c in casts)
    )
    credit_graph = CreditGraph.of(movies_df, credits_per_salt=4)
    assert credit_graph.salted
    return credit_graph


def test_influence_with_salted_keys(salted_graph, casts):
    assert_same_rows(influence(salted_graph).collect(), expected_influence(casts))


def test_influence_over_many_blocks(salted_graph, casts, monkeypatch):
    monkeypatch.setattr("reelmill.network.influence.CREDITS_PER_BLOCK", 10)
    assert_same_rows(influence(salted_graph).collect(), expected_influence(casts))


def test_page_rank_shuffle_bytes_per_credit_are_bounded(spark):
    cast_expr = "array_join(transform(sequence(1, 5), n -> string(pmod(hash(id, n), 8000))), ',')"
    credit_graph = CreditGraph.of(
        spark.range(6000).selectExpr("'' AS director", f"{cast_expr} AS cast")
    )
    assert shuffled_bytes(spark, lambda: page_rank(credit_graph)) < 20 * 30_000 * 16


def test_communities_with_salted_keys_and_large_casts(salted_graph, casts):
    communities_df = detect_communities(salted_graph, iterations=3, short_cast=5)
    assert_same_rows(
        communities_df.collect(), expected_communities(casts, iterations=3)
    )


def test_collaborator_counts_with_large_casts(salted_graph, casts):
    counts_df = count_collaborators(salted_graph, short_cast=3).select(
        "person", "collaborators"
    )
    assert_same_rows(
        counts_df.collect(),
        [
            (person, len(neighbors))
            for person, neighbors in build_adjacency(casts).items()
        ],
    )


def test_degrees_of_separation_cleans_up_intermediate_results(
    spark, salted_graph, casts, monkeypatch
):
    monkeypatch.setattr(distance, "LEVELS_PER_CHECK", 3)
    dirs_before = list_materialized_dirs(spark)
    assert_same_rows(
        distance.compute_degrees_of_separation(salted_graph).collect(),
        expected_distances(casts),
    )
    assert len(list_materialized_dirs(spark) - dirs_before) == 1


def test_large_overlapping_casts_avoid_quadratic_shuffle(spark, monkeypatch):
    names = [f"p{i:05}" for i in range(15_000)]
    movie_rows = [(None, ",".join(names[:10_000])), (None, ",".join(names[5000:]))]
    credit_graph = CreditGraph.of(
        create_df(spark, "director string, cast string", *movie_rows)
    )
    counts_df = count_collaborators(credit_graph).select("person", "collaborators")
    assert collect_sorted_rows(counts_df) == [
        *zip(names, [9999] * 5000 + [14_999] * 5000 + [9999] * 5000)
    ]
    assert shuffled_rows(counts_df) < 10 * len(names)

    shuffled_row_counts = []
    original_materialize = graph.materialize
    dirs_before = list_materialized_dirs(spark)
    for module in ("graph", "communities"):
        monkeypatch.setattr(
            f"reelmill.network.{module}.materialize",
            lambda df: shuffled_row_counts.append(shuffled_rows(df))
            or original_materialize(df),
        )
    communities_df = detect_communities(credit_graph, iterations=1)
    expected = [names[1]] + [names[0]] * 4999 + [names[5001]] + [names[5000]] * 9999
    assert collect_sorted_rows(communities_df, "person", "community") == [
        *zip(names, expected)
    ]
    assert sum(shuffled_row_counts) < 40 * len(names)
    assert len(list_materialized_dirs(spark) - dirs_before) == 1
