import random

import pytest

from relaylens.operators import graphs
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records one entry per DataFrame the graph operators materialize."""
    calls, materialize = [], graphs.materialize
    monkeypatch.setattr(
        graphs, "materialize", lambda df: calls.append(1) or materialize(df)
    )
    return calls


def reference_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        smaller, larger = sorted((components[src], components[dst]), key=len)
        larger |= smaller
        components.update(dict.fromkeys(smaller, larger))
    return [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]


@pytest.mark.parametrize("block_rows", [40, graphs.BLOCK_ROWS])
def test_connected_components_with_long_chain_hub_and_random_edges(
    spark, passes, block_rows
):
    rng = random.Random(1)
    chain = rng.sample(range(-1_000, 1_000), 2_000)
    edges = [
        *zip(chain, chain[1:]),
        *((2**62, node) for node in range(5_000, 6_500)),
        *(
            (rng.randrange(7_000, 7_900), rng.randrange(7_000, 7_900))
            for _ in range(600)
        ),
        *[(9_000, 9_000), (9_001, 9_002), (9_002, 9_001)],
    ]
    edges_df = spark.createDataFrame(
        rng.sample(edges, len(edges)), "a BIGINT, b BIGINT"
    )
    components_df = graphs.connected_components(edges_df, "a", "b", block_rows)
    assert_same_rows(components_df.collect(), reference_components(edges))
    assert len(passes) <= 12


def test_find_roots_with_long_chain_cycles_and_dangling_parents(spark, passes):
    parents = {node: node - 1 for node in range(300)}
    parents |= dict.fromkeys(range(1_000, 1_200), 150)
    parents |= {500: 500, 501: 502, 502: 503, 503: 501, 504: 503, 505: 504, 600: None}

    def find_root_and_depth(node):
        path = [node]
        while parents[path[-1]] in parents:
            if parents[path[-1]] in path:
                return None, None
            path.append(parents[path[-1]])
        return path[-1], len(path) - 1

    nodes_df = spark.createDataFrame(list(parents.items()), "id BIGINT, parent BIGINT")
    assert_same_rows(
        graphs.find_roots(nodes_df, "id", "parent", block_rows=10).collect(),
        [
            (node, parent, *find_root_and_depth(node))
            for node, parent in parents.items()
        ],
    )
    assert len(passes) <= 12
