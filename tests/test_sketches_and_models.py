"""Approximate figures stay inside their stated bounds; learned scores are sane;
queries without reference SQL agree with brute-force versions."""

import math

import pytest

from shopwright.jobs import reports
from shopwright.operators.sketches import heavy_hitters
from shopwright.plans import clicks
from shopwright.plans.lake import RetailLake


def test_heavy_hitters_bounds_on_skewed_rows(spark):
    # Made-up stream: one very hot item, a few warm ones and a long tail.
    rows = [("m", "hot")] * 3000 + [("m", f"warm{i}") for i in range(30) for _ in range(40)]
    rows += [("m", f"tail{i}") for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, item string").repartition(7)
    eps = 0.01
    got = {r.item: r.estimate for r in heavy_hitters(df, ["g"], "item", 5, eps).collect()}
    n = len(rows)
    exact = {}
    for _, item in rows:
        exact[item] = exact.get(item, 0) + 1
    assert "hot" in got
    for item, est in got.items():
        assert exact[item] - eps * n <= est <= exact[item]


def test_identity_components_against_union_find(spark, odd_dir):
    got = {r.customer_id: r for r in reports.identity_graph_components(spark, odd_dir).collect()}
    edges = RetailLake.from_folder(spark, odd_dir).stg_clickstream.filter(
        "customer_id is not null and session_id is not null").select("customer_id", "session_id").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in edges:
        parent[find(("c", e.customer_id))] = find(("s", e.session_id))
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    for comp in members.values():
        custs = sorted(n[1] for n in comp if n[0] == "c")
        sessions = [n for n in comp if n[0] == "s"]
        for c in custs:
            assert got[c].component_id == custs[0]
            assert got[c].component_customers == len(custs)
            assert got[c].component_sessions == len(sessions)
    assert len(got) == len({e.customer_id for e in edges})


def test_components_of_a_long_chain(spark):
    from shopwright.operators.graph import bipartite_components

    # Made-up chain: customer i shares session i with customer i + 1, listed in
    # descending id order so the smallest id sits at the far end of the chain.
    n = 120
    edges = [(f"c{i:04d}", f"s{i:04d}") for i in range(n)] + [(f"c{i + 1:04d}", f"s{i:04d}") for i in range(n)]
    edges += [("z1", "lonely")]
    df = spark.createDataFrame(edges, "customer_id string, session_id string")
    got = {r.customer_id: r.component_id for r in
           bipartite_components(df, "customer_id", "session_id", max_rounds=20).collect()}
    assert all(v == "c0000" for k, v in got.items() if k != "z1")
    assert got["z1"] == "z1" and len(got) == n + 2
