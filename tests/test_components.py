import random
from collections import defaultdict
from unittest import mock

import pytest

from tests.support import to_multiset
from tierhouse.operators import components
from tierhouse.operators.components import find_linked_groups
from tierhouse.sources.raw import create_dataframe


def reference_connected_components(edges):
    """Yield (id, component's minimum id, component size) using a naive breadth-first search."""
    links_by_id = defaultdict(set)
    ids_by_link = defaultdict(set)
    for id_, link in edges:
        if id_ is not None:
            links_by_id[id_] |= {link} - {None}
            ids_by_link[link].add(id_)
    unvisited = set(links_by_id)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour
                for id_ in frontier
                for link in links_by_id[id_]
                for neighbour in ids_by_link[link]
            } - component
        unvisited -= component
        yield from ((id_, min(component), len(component)) for id_ in component)


def make_chain_graph(ids):
    return [
        (id_, f"link {position + offset}")
        for position, id_ in enumerate(ids)
        for offset in (0, 1)
    ]


def make_random_graph(seed):
    choice = random.Random(seed).choice
    ids = [None, -(2**63), 2**63 - 1, *range(-200, 400)]
    links = [None, *map(str, range(700))]
    return [(choice(ids), choice(links)) for _ in range(800)]


GRAPHS = {
    "nothing": [],
    "no links": [(1, None), (2, None), (3, "a"), (3, "a"), (None, "a")],
    "a null id is no bridge": [(1, "a"), (None, "a"), (None, "b"), (2, "b")],
    "a star on a ring": [(id_, "a") for id_ in range(50)]
    + make_chain_graph([7, 60, 61, 7]),
    "one id with many links": [
        (id_, str(number)) for number in range(50) for id_ in (99, number)
    ],
    "random": make_random_graph(4),
}


@pytest.mark.parametrize("graph", GRAPHS)
def test_connected_components_match_bfs_reference(spark, graph):
    edges_df = create_dataframe(spark, GRAPHS[graph], "id bigint, link string")
    assert to_multiset(find_linked_groups(edges_df, "id", "link")) == to_multiset(
        reference_connected_components(GRAPHS[graph])
    )


def test_long_chain_converges_in_few_iterations(spark):
    edges_df = create_dataframe(
        spark, make_chain_graph(range(5000)), "id bigint, link string"
    )
    with mock.patch.object(
        components, "_lowest_neighbours", wraps=components._lowest_neighbours
    ) as neighbours_spy:
        assert to_multiset(find_linked_groups(edges_df, "id", "link")) == to_multiset(
            (id_, 0, 5000) for id_ in range(5000)
        )
    assert neighbours_spy.call_count <= 16
