"""Connected components against union-find."""

import random

import pytest

from zonalytics.operators.components import connected_components

_RANDOM = random.Random(3)
GRAPHS = {
    "path": [(i, i + 1) for i in range(60)],
    "random": [(_RANDOM.randrange(300), _RANDOM.randrange(300)) for _ in range(140)],
    "star": [(7, i) for i in range(50)],
    "none": [],
}


def smallest_reachable(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


@pytest.mark.parametrize("graph", GRAPHS)
def test_every_node_gets_its_smallest_reachable_id(spark, graph):
    found = connected_components(spark.createDataFrame(GRAPHS[graph], "a long, b long"))
    assert sorted(map(tuple, found.collect())) == sorted(smallest_reachable(GRAPHS[graph]).items())
