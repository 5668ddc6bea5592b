"""Link-chain roots and rings against brute-force walks and union-find."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import duckdb_result
from ledgerloom.jobs import links as Lk
from ledgerloom.jobs.snapshots import LATEST_FRAUD_DETAIL_SQL
from ledgerloom.operators.enrich import join_counted
from ledgerloom.operators.graph import connected_components, resolve_links


def walk_roots(link):
    out = {}
    for a in link:
        path, pos, node = [a], {a: 0}, a
        while node in link:
            nxt = link[node]
            if nxt in pos:
                r = min(path[pos[nxt]:])
                out[a] = (r, path.index(r))
                break
            pos[nxt] = len(path)
            path.append(nxt)
            node = nxt
        else:
            out[a] = (node, len(path) - 1)
    return out


def union_find_groups(pairs, nodes):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for n in nodes:
        find(n)
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return groups


def test_resolve_links_chains_and_cycles(spark):
    # A long chain, a chain into a 3-cycle, a self-link and a link to a number with no link of its own.
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    cycle = [("t1", "t2"), ("t2", "x3"), ("x3", "x1"), ("x1", "x2"), ("x2", "x3")]
    other = [("s", "s"), ("p", "missing")]
    links = dict(chain + cycle + other)
    df = resolve_links(spark.createDataFrame(chain + cycle + other, "node string, next string"))
    got = {r["node"]: (r["root"], r["hops"]) for r in df.collect()}
    assert got == walk_roots(links)


def test_components_of_a_path_and_a_star(spark):
    edges = [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(30)] + [("hub", f"s{i}") for i in range(10)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    nodes = {n for e in edges for n in e}
    groups = union_find_groups(edges, sorted(nodes))
    want = {n: min(g) for g in groups.values() for n in g}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duplicate_roots_match_walk(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    cur = duckdb_result(folder, LATEST_FRAUD_DETAIL_SQL)
    link = {a: o.strip() for a, o in zip(cur.app_num, cur.orig_app_for_dup) if isinstance(o, str) and o.strip()}
    got = {r.app_num: (r.root_app_num, r.hops) for r in Lk.duplicate_app_roots(spark, folder).collect()}
    assert got == walk_roots(link)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rings_match_union_find(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    cur = duckdb_result(folder, LATEST_FRAUD_DETAIL_SQL)
    pairs = []
    for a, e, ip in zip(cur.app_num, cur.email_address, cur.ip_address):
        if isinstance(e, str) and e.strip().lower():
            pairs.append(("0|" + a, "1|e|" + e.strip().lower()))
        if isinstance(ip, str) and ip.strip():
            pairs.append(("0|" + a, "1|i|" + ip.strip()))
    nodes = sorted({"0|" + a for a in cur.app_num} | {b for _, b in pairs})
    want = {}
    for g in union_find_groups(pairs, nodes).values():
        apps = [n[2:] for n in g if n.startswith("0|")]
        if len(apps) >= 2:
            for a in apps:
                want[a] = (min(apps), len(apps))
    got = {r.app_num: (r.ring_id, r.ring_size) for r in Lk.fraud_ring_components(spark, folder).collect()}
    assert got == want


def test_components_with_a_hub_chains_and_self_links(spark):
    # One hub holds most edges; a chain hangs off it; a second chain and a self-linked node stay apart.
    hub = [("hub", f"n{i:04d}") for i in range(3000)]
    chain = [("n0001", "z000")] + [(f"z{i:03d}", f"z{i + 1:03d}") for i in range(60)]
    apart = [(f"y{i:03d}", f"y{i + 1:03d}") for i in range(45)] + [("self", "self"), ("y003", "y003")]
    edges = hub + chain + apart + [(None, "n1"), ("n2", None)]
    got = [(r["node"], r["component"]) for r in
           connected_components(spark.createDataFrame(edges, "src string, dst string").repartition(7)).collect()]
    groups = union_find_groups(hub + chain + apart, {n for e in hub + chain + apart for n in e})
    assert sorted(got) == sorted((n, min(g)) for g in groups.values() for n in g)


def test_counted_join_broadcasts_only_heavy_keys(spark):
    many = spark.range(5000).selectExpr("CASE WHEN id < 3000 THEN 'hot' ELSE concat('k', id) END AS k", "id")
    one = many.groupBy("k").count().withColumnRenamed("count", "n").withColumn("n2", F.col("n"))
    joined = join_counted(many, one, "k", "n", 5000)
    assert joined.count() == 5000
    assert joined.where("k = 'hot' AND n2 = 3000").count() == 3000
    assert joined.where("k <> 'hot' AND n2 = 1").count() == 2000
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().toString()
