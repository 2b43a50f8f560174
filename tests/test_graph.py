"""Graph operators against brute-force versions on small built graphs and on sf0.01."""

import numpy as np
import pytest

from authlens.operators import graph
from authlens.plans import graphs
from tests.conftest import sf_dir


# Host names in these graphs are made up for the test.
def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def _brute_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        if a == b:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for p in pairs if p[0] != p[1] for n in p}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_long_chain_and_islands(spark):
    chain = [(f"N{i:03d}", f"N{i + 1:03d}") for i in range(60)]  # diameter 60
    pairs = chain[::-1] + [("B", "A"), ("C", "B"), ("Z", "Y"), ("Q", "Q")]
    got = {r["node"]: (r["component"], r["size"]) for r in graph.connected_components(_edges(spark, pairs)).collect()}
    assert got == _brute_components(pairs)


def _brute_pagerank(pairs, d=0.85, iters=500):
    nodes = sorted({n for p in pairs for n in p})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _ in pairs:
        out[idx[a]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        new = np.full(n, (1 - d) / n) + d * r[out == 0].sum() / n
        for a, b in pairs:
            new[idx[b]] += d * r[idx[a]] / out[idx[a]]
        r = new
    return dict(zip(nodes, r))


def test_pagerank_small_graph_with_dangling_node(spark):
    pairs = [("A", "B"), ("B", "C"), ("C", "A"), ("A", "D"), ("E", "A")]  # D has no out-edge
    got = {r["node"]: r["rank"] for r in graph.pagerank(_edges(spark, pairs)).collect()}
    want = _brute_pagerank(pairs)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-6)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)


def test_pagerank_on_log_hosts(spark):
    d = sf_dir("sf0.01")
    edges = graph.host_edges(graphs.events_of(spark, d))
    pairs = [(r["src"], r["dst"]) for r in edges.collect()]
    want = _brute_pagerank(pairs, iters=300)
    got = {r["host"]: r["rank"] for r in graphs.host_pagerank(spark, d).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-4)


def test_reachability_hops(spark):
    pairs = [("A", "B"), ("B", "C"), ("C", "D"), ("D", "E"), ("A", "C"), ("E", "A"), ("X", "Y")]
    got = {r["node"]: r["hops"] for r in graph.reachable_within(_edges(spark, pairs), "A", 3).collect()}
    assert got == {"B": 1, "C": 1, "D": 2, "E": 3}
    assert graph.reachable_within(_edges(spark, pairs), "nowhere", 3).count() == 0
