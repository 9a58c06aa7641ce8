"""Identity clusters agree with a brute-force union-find over the same links."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clickmart.functions.identity import is_missing
from clickmart.operators.components import component_roots, split_centres, with_least_neighbour
from clickmart.operators.identity_graph import stitch_identities
from clickmart.plans.common import Tables
from tests.fixtures import Z, raw_events


def brute_force(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, c in pairs:
        nodes = [n for n in (u, c) if n is not None]
        for n in nodes:
            find(n)
        if len(nodes) == 2:
            a, b = find(nodes[0]), find(nodes[1])
            if a != b:
                parent[max(a, b)] = min(a, b)
    clusters = {}
    for n in list(parent):
        clusters.setdefault(find(n), []).append(n)
    out = {}
    for members in clusters.values():
        root = min(m.encode() for m in members).decode()
        for m in members:
            out[m] = (root, len(members))
    return out


def _pairs(df):
    rows = df.select(*[F.when(~is_missing(c), F.col(c)).alias(c) for c in ("user_id", "cookie_id")]).distinct().collect()
    return [(f"user:{r.user_id}" if r.user_id is not None else None,
             f"cookie:{r.cookie_id}" if r.cookie_id is not None else None) for r in rows]


def test_long_chain_and_isolated_nodes(spark):
    # A chain U0-C0-U1-C1-...-U9-C9, a lone cookie and a lone account, and repeated rows.
    rows = []
    for i in range(10):
        rows.append(dict(user_id=f"U{i}", cookie_id=f"C{i}"))
        if i:
            rows.append(dict(user_id=f"U{i}", cookie_id=f"C{i - 1}"))
    rows += [dict(user_id=Z, cookie_id="LONE"), dict(user_id="SOLO", cookie_id=""), dict(user_id="U3", cookie_id="C3")]
    events = raw_events(spark, [dict(event_timestamp="2026-04-01 00:00:00", event_type="page_view", **r) for r in rows])
    got = {r.node_key: (r.cluster_id, r.cluster_size) for r in stitch_identities(events).collect()}
    assert got == brute_force(_pairs(events))
    assert got["user:U9"] == ("cookie:C0", 20) and got["cookie:LONE"] == ("cookie:LONE", 1)
    assert got["user:SOLO"] == ("user:SOLO", 1)


def test_matches_brute_force_on_table(spark, sf001):
    events = Tables(spark, sf001).raw_events
    got = {r.node_key: (r.cluster_id, r.cluster_size) for r in stitch_identities(events).collect()}
    assert got == brute_force(_pairs(events))


def test_centre_of_a_large_cluster(spark):
    edges = spark.range(1, 3001, numPartitions=6).select(F.lit(0).cast("long").alias("a"), F.col("id").alias("b"))
    assert {(r.node, r.root) for r in component_roots(edges, 1000).collect()} == {(n, 0) for n in range(1, 3001)}
    directed = edges.toDF("x", "y")
    centres, others = split_centres(directed, 3000)
    assert [r.x for r in centres.collect()] == [0] and others.count() == 0
    tasks = with_least_neighbour(directed, 3000).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 6 and max(r["count"] for r in tasks) == 500


@pytest.mark.parametrize("edges_per_task", [80, 10_000])
@pytest.mark.parametrize("kind", ["long", "string"])
def test_components_over_any_number_of_tasks(spark, edges_per_task, kind):
    draw = random.Random(edges_per_task)
    links = [(draw.randrange(400), draw.randrange(400)) for _ in range(250)] + [(n, n + 1) for n in range(500, 560)] + [(3, 3)]
    links = [(a, b) if kind == "long" else (f"é{a}", f"é{b}") for a, b in links]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    edges = spark.createDataFrame(links, f"a {kind}, b {kind}")
    assert {r.node: r.root for r in component_roots(edges, edges_per_task).collect()} == {n: root(n) for n in parent if root(n) != n}
    assert component_roots(edges.limit(0), edges_per_task).count() == 0
