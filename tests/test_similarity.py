"""Check similarity joins and connected components against brute-force reference results."""

from __future__ import annotations

import random
from itertools import combinations, product

import pytest

from reelmill.operators.components import connected_components
from reelmill.operators.edit_distance import edit_distance_join, find_single_edit_links
from reelmill.operators.similar_sets import CROWD, find_most_similar_sets
from tests.support import (
    assert_same_rows,
    components,
    edit_distance,
    create_df,
    collect_sorted_rows,
)


def generate_text_rows(
    seed: int, count: int, alphabet: str, max_length: int, template: str = "{}"
) -> list[tuple]:
    rng = random.Random(seed)
    texts = (
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
        for _ in range(count)
    )
    return sorted({(rng.choice([1, 1, 2]), template.format(text)) for text in texts})


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, node) for node in range(1001, 1200)
    ]
    edges += [(rng.randint(2000, 2300), rng.randint(2000, 2300)) for _ in range(120)]
    edges += [(5000, 5000), (1, 0)]
    actual = dict(
        connected_components(create_df(spark, "a long, b long", *edges)).collect()
    )
    expected = components({node for edge in edges for node in edge}, edges)
    assert actual.keys() == {
        node for node, component in expected.items() if len(component) > 1
    }
    for node, component_id in actual.items():
        assert component_id in expected[node]
        assert {actual[member] for member in expected[node]} == {component_id}


@pytest.mark.parametrize(
    ("limit", "letters", "longest", "form"),
    [(1, "ab😀", 6, "{}"), (2, "abé😀", 8, "{}"), (2, "abcdefg", 4, "Part{}")],
    ids=["one edit", "two edits", "common phrase"],
)
def test_edit_distance_join_matches_brute_force(spark, limit, letters, longest, form):
    left, right = (
        generate_text_rows(seed, 250, letters, longest, form) for seed in (1, 2)
    )
    dfs = (
        create_df(spark, "year int, text string", *rows, (1, None))
        for rows in (left, right)
    )
    expected = [
        (year, text, other_text, distance)
        for (year, text), (other_year, other_text) in product(left, right)
        if year == other_year and (distance := edit_distance(text, other_text)) <= limit
    ]
    assert (
        collect_sorted_rows(edit_distance_join(*dfs, ["year"], "text", limit, "other"))
        == expected
    )


def test_single_edit_links_yield_same_components_as_brute_force(spark):
    rows_by_node = dict(enumerate(generate_text_rows(3, 400, "abcd😀", 6)))
    node_rows = [(node, *row) for node, row in rows_by_node.items()]
    df = create_df(spark, "node long, year int, text string", *node_rows)
    reference_edges = [
        (node, other_node)
        for (node, year, text), (other_node, other_year, other_text) in combinations(
            node_rows, 2
        )
        if year == other_year and edit_distance(text, other_text) == 1
    ]
    edges = find_single_edit_links(df, "node", ["year"], "text").collect()
    assert components(rows_by_node, edges) == components(rows_by_node, reference_edges)


@pytest.mark.parametrize("crowd", [CROWD, 12, 2])
def test_most_similar_sets_are_independent_of_frequency_threshold(spark, crowd):
    rng = random.Random(4)
    sets = {
        set_id: {f"star{rng.randint(0, 5)}" for _ in range(rng.randint(0, 5))}
        | {f"extra{rng.randint(0, 60)}" for _ in range(rng.randint(0, 4))}
        for set_id in range(180)
    }
    df = create_df(
        spark, "id long, items array<string>", *((n, list(s)) for n, s in sets.items())
    )
    expected = []
    for set_id, items in sets.items():
        candidates = [
            (
                other_id,
                len(items & other_items),
                len(items & other_items) / len(items | other_items),
            )
            for other_id, other_items in sets.items()
            if other_id != set_id and len(items & other_items) >= 2
        ]
        top_matches = sorted(candidates, key=lambda match: (-match[2], match[0]))[:3]
        expected += [
            (set_id, *match, rank) for rank, match in enumerate(top_matches, start=1)
        ]
    assert_same_rows(find_most_similar_sets(df, 3, 2, crowd).collect(), expected)
