"""Tests comparing connected components and one-edit pairs with brute-force implementations."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from random import Random

import pytest

from coverbook.operators.components import connected_components
from coverbook.operators.near_match import find_one_edit_pairs
from coverbook.schemas import BIGINT, TEXT, build_schema
from coverbook.sources.literals import from_rows
from tests.comparison import to_multiset


def make_edge_case_graph():
    rng = Random(5)
    chain = list(pairwise(range(200)))
    shuffled_chain = list(pairwise(rng.sample(range(1_000, 1_100), 100)))
    star = [(leaf, 2_500) for leaf in range(2_000, 2_300)]
    sparse = [
        (rng.randrange(3_000, 3_300), rng.randrange(3_000, 3_300)) for _ in range(160)
    ]
    corner_cases = [(-(2**63), 2**63 - 1), (9_000, 9_000), (1, 0), (0, 1)]
    return chain + shuffled_chain + star + sparse + corner_cases


def brute_force_components(edges):
    components = []
    for a, b in edges:
        overlapping = [
            component for component in components if a in component or b in component
        ]
        components = [
            component for component in components if component not in overlapping
        ]
        components.append(frozenset({a, b}).union(*overlapping))
    return {component for component in components if len(component) > 1}


@pytest.mark.parametrize(
    "limit", ["-1", "2000", "10m"], ids=["no_pass", "last_passes", "all"]
)
def test_components_match_brute_force_across_broadcast_thresholds(
    spark, as_if_large, configure, limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    edges = make_edge_case_graph()
    labels_df = connected_components(
        from_rows(spark, edges, build_schema(a=BIGINT, b=BIGINT))
    )
    nodes_by_component = defaultdict(list)
    for node, component in labels_df.collect():
        nodes_by_component[component].append(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    expected = brute_force_components(edges)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_graph_with_only_self_loops_has_no_components(spark):
    labels_df = connected_components(
        from_rows(spark, [(1, 1)], build_schema(a=BIGINT, b=BIGINT))
    )
    assert labels_df.columns == ["node", "component"] and labels_df.isEmpty()


def edit_distance(left, right):
    if not left or not right:
        return len(left) + len(right)
    return min(
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
        edit_distance(left[1:], right[1:]) + (left[0] != right[0]),
    )


def test_one_edit_pairs_match_brute_force(spark):
    words = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product("aA 😀", repeat=length)
    ]
    rows = [("g", word) for word in [*words, *words[:9], "", None]] + [("other", "a")]
    pairs_df = find_one_edit_pairs(
        from_rows(spark, rows, build_schema(name=TEXT, word=TEXT)), "name", "word"
    )
    expected = [
        ("g", *pair)
        for pair in combinations(sorted(words), 2)
        if edit_distance(*pair) == 1
    ]
    assert to_multiset(pairs_df) == Counter(expected)
