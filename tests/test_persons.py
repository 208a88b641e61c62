"""Compare person clusters with a reference breadth-first search."""

import random
from collections import Counter, defaultdict

import pytest

from rollkeeper.analytics.queries import person_clusters
from rollkeeper.plans.components import connected_components
from rollkeeper.schemas import LONG, layout
from tests.support import row_multiset, make_df, read_rows


def reference_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited = set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        unvisited -= component
        yield component


def expected_clusters(data_dir):
    edges = []
    for row in read_rows(data_dir, "status_current") + read_rows(
        data_dir, "status_history"
    ):
        key = ("key", row["platform_id"], row["sponsor_id"])
        identifiers = [
            ("id", row["platform_id"]),
            ("member", key[2], row["member_id"]),
            ("account", row["cw_user_uuid"]),
        ]
        edges += [
            (key, key),
            *((key, identifier) for identifier in identifiers if identifier[-1]),
        ]
    clusters = (
        [node[1:] for node in nodes if node[0] == "key"]
        for nodes in reference_components(edges)
    )
    return Counter((*key, *min(keys), len(keys)) for keys in clusters for key in keys)


def test_clusters_match_reference_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert row_multiset(person_clusters(spark, data_dir)) == expected_clusters(data_dir)


@pytest.mark.usefixtures("small_keys_are_hot")
def test_clusters_match_reference_on_edge_cases_with_hot_key(spark, odd_dir):
    assert row_multiset(person_clusters(spark, odd_dir)) == expected_clusters(odd_dir)


def test_connected_components_converge_on_long_chains_and_stars(spark):
    nodes = random.Random(0).sample(range(10_000), 900)
    chain = list(zip(nodes[:400], nodes[1:400]))
    star = [(nodes[400], leaf) for leaf in nodes[401:800]]
    edges = chain + star + list(zip(nodes[800::2], nodes[801::2])) + chain[:5]

    edges_df = make_df(
        spark, layout(a=LONG, b=LONG), [{"a": a, "b": b} for a, b in edges]
    )
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, reference_components(edges))
    )
