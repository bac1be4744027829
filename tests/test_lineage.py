"""Connected components: long chains, stars, repeated edges, loops and lone nodes."""

from __future__ import annotations

import random

from kantor.operators.lineage import connected_components


def _components(spark, nodes, edges):
    kind = "string" if isinstance(nodes[0], str) else "long"
    rows = connected_components(
        spark.createDataFrame([(n,) for n in nodes], f"node {kind}"),
        spark.createDataFrame(edges, f"src {kind}, dst {kind}"),
    ).collect()
    assert len(rows) == len(set(nodes))
    return {r.node: r.component for r in rows}


def test_chain_of_several_hundred_identifiers_is_one_component(spark):
    names = [f"T{i:04d}" for i in range(600)]
    edges = list(zip(names, names[1:], strict=False))
    random.Random(3).shuffle(edges)
    assert set(_components(spark, names, edges).values()) == {"T0000"}


def test_random_graph_matches_union_find(spark):
    rnd = random.Random(5)
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(170)] + [(7, 7), (8, None), (1, 2), (2, 1)]
    root = list(range(300))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        if b is not None:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    assert _components(spark, list(range(300)), edges) == {i: find(i) for i in range(300)}
