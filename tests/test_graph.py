"""Graph jobs against direct computations on small made-up graphs."""

import numpy as np

from quarry.operators import graph as G


def test_pagerank_matches_dense_solution(spark):
    ids = ["a", "b", "c", "d", "e"]
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "c")]
    nodes = spark.createDataFrame([(i,) for i in ids], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r["work_id"]: r["rank"] for r in G.pagerank(nodes, e).collect()}
    n, d = len(ids), 0.85
    idx = {v: i for i, v in enumerate(ids)}
    out = {v: [t for s, t in edges if s == v] for v in ids}
    m = np.zeros((n, n))
    for v, targets in out.items():
        for t in targets:
            m[idx[t], idx[v]] = 1 / len(targets)
        if not targets:
            m[:, idx[v]] = 1 / n
    r = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    r = r / r.sum()
    for v in ids:
        assert abs(got[v] - r[idx[v]]) <= 1e-4 * r[idx[v]]


def test_components_match_union_find(spark):
    edges = [("a", "b"), ("c", "b"), ("d", "e"), ("f", "f"), ("g", "h"), ("h", "i"), ("i", "g")]
    nodes = sorted({x for e in edges for x in e} | {"z"})
    got = {r["id"]: r["component"] for r in G.connected_components(
        spark.createDataFrame([(x,) for x in nodes], "id string"), spark.createDataFrame(edges, "u string, v string")
    ).collect()}
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        parent[max(a, b)] = min(a, b)
    want = {}
    for x in nodes:
        root = find(x)
        want[x] = min(y for y in nodes if find(y) == root)
    assert got == want
