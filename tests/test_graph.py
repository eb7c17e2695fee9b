"""Connected components against a plain union-find over small graphs."""

import random

from tollgate.operators.graph import connected_components


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def components(spark, pairs, **options):
    rows = connected_components(spark.createDataFrame(pairs, "a long, b long"), "a", "b", **options).collect()
    assert len(rows) == len({r["node"] for r in rows})
    return {r["node"]: r["component"] for r in rows}


def test_random_graph_chain_and_star(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    pairs += [(1000 + i, 1001 + i) for i in range(120)] + [(5000, 5000 + i) for i in range(1, 150)]
    expected = union_find([(a, b) for a, b in pairs if a != b])
    odd_pairs = pairs + [(7, 7), (None, 3), (4, None)] + pairs[:20]
    assert components(spark, odd_pairs) == expected
    assert components(spark, odd_pairs, last_links=20) == expected


def test_no_links(spark):
    assert components(spark, []) == {}
    assert components(spark, [(5, 5)]) == {}
