"""Hand-sized inputs with known answers, checked against brute force in Python.

The small graphs, matrices, points and lines below are made up for the tests.
"""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from iterspark.operators import graph as G
from iterspark.operators import kmeans as KM
from iterspark.operators import wordcount as WC
from iterspark.plans import kmeans as kmeans_plans

# -- matrix multiplication ---------------------------------------------------------


def _operands(spark, m, n, size, job=1):
    ms = spark.createDataFrame([(job, size, *e) for e in m], "job_id bigint, size int, i int, j int, v bigint")
    ns = spark.createDataFrame([(job, size, *e) for e in n], "job_id bigint, size int, j int, k int, v bigint")
    return ms, ns


def _cells(df):
    return {(r["i"], r["k"]): r["v"] for r in df.collect()}


# -- PageRank --------------------------------------------------------------------

# Edges with a parallel edge, a self-loop, a source-only node (4) and a dead end (5).
B3_EDGES = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 3), (3, 1), (4, 1), (2, 5)]


def _brute_pagerank(edges, rounds, beta=0.8, teleport=False):
    nodes = sorted({u for e in edges for u in e})
    n = len(nodes)
    deg = {u: sum(1 for s, _ in edges if s == u) for u in nodes}
    dsts = {d for _, d in edges}
    r = {u: 1.0 / n for u in nodes} if teleport else {u: (1.0 / n if deg[u] else 0.0) for u in nodes}
    leak = None
    for _ in range(rounds):
        c = {u: 0.0 for u in nodes}
        for s, d in edges:
            c[d] += beta * r[s] / deg[s]
        receivers = nodes if teleport else [u for u in nodes if u in dsts]
        for u in receivers:
            c[u] += (1 - beta) / n
        s_sum = sum(c[u] for u in receivers)
        leak = 1 - s_sum
        r = {u: (c[u] + leak / n if u in receivers else 0.0) for u in nodes}
    return r, leak


def _edges(spark, edges):
    return spark.createDataFrame(edges, "src bigint, dst bigint")


def test_graph_roles_and_degrees(spark):
    edges = _edges(spark, B3_EDGES)
    assert {r["id"] for r in G.source_only_nodes(edges).collect()} == {4}
    assert {r["id"] for r in G.dead_end_nodes(edges).collect()} == {5}
    assert {r["id"]: r["degree"] for r in G.out_degree(edges).collect()} == {1: 3, 2: 2, 3: 2, 4: 1}
    summary = G.graph_summary(edges).first().asDict()
    assert summary == {
        "n_edges": 8, "n_distinct_edges": 7, "n_nodes": 5, "n_source_only": 1, "n_dead_ends": 1,
        "n_self_loops": 1, "max_in_degree": 3, "max_out_degree": 3,
    }


# -- top-k ------------------------------------------------------------------------


# -- k-means ------------------------------------------------------------------------


def _points_1d(spark, xs):
    return spark.createDataFrame(
        [("f", i, float(x)) for i, x in enumerate(xs)], "file string, line_no bigint, x0 double"
    )


def test_kmeans_one_dimension_tie_and_empty_cluster(spark):
    wide = _points_1d(spark, [0, 1, 2, 9, 10, 5])
    result = KM.kmeans(wide, {"s": [[0.0], [10.0], [100.0]]}, 1, "l1", rounds=3)
    assert [round(r.total_cost, 9) for r in result.rounds] == [9.0, 7.0, 7.0]
    assert result.centres["s"] == [[2.0], [9.5], [100.0]]
    assigned = {r["line_no"]: r["cid"] for r in KM.assign(wide, {"s": [[0.0], [10.0], [100.0]]}, "l1", 1).collect()}
    assert [assigned[i] for i in range(6)] == [0, 0, 0, 1, 1, 0]


def test_kmeans_empty_cluster_policies(spark):
    wide = _points_1d(spark, [0, 1, 2, 9, 10, 5])
    keep = KM.kmeans(wide, {"s": [[0.0], [100.0], [10.0]]}, 1, "l1", rounds=2, empty="keep")
    compact = KM.kmeans(wide, {"s": [[0.0], [100.0], [10.0]]}, 1, "l1", rounds=2, empty="compact")
    assert keep.rounds[1].total_cost == pytest.approx(7.0)
    assert compact.rounds[1].total_cost == pytest.approx(6.5)


def test_kmeans_two_dimensions_against_numpy(spark):
    rng = np.random.default_rng(3)
    pts = np.round(rng.normal(size=(80, 2)) * 5, 3)
    cs = pts[:4].tolist()
    wide = spark.createDataFrame(
        [("f", i, float(a), float(b)) for i, (a, b) in enumerate(pts)], "file string, line_no bigint, x0 double, x1 double"
    )
    for metric in ("l1", "l2"):
        result = KM.kmeans(wide, {"s": cs}, 2, metric, rounds=5)
        c = np.array(cs)
        for t in range(5):
            d = np.abs(pts[:, None, :] - c[None]).sum(-1) if metric == "l1" else np.sqrt(((pts[:, None, :] - c[None]) ** 2).sum(-1))
            a = d.argmin(1)
            assert result.rounds[t].total_cost == pytest.approx(d.min(1).sum(), rel=1e-12)
            c = np.array([pts[a == k].mean(0) if (a == k).any() else c[k] for k in range(len(c))])
        assert np.allclose(np.array(result.centres["s"]), c, rtol=1e-12)


# -- word count ---------------------------------------------------------------------


def test_word_count_separators(spark):
    # Made-up lines: doubled blanks, a TAB, a trailing blank, case and punctuation.
    lines = spark.createDataFrame([("f", 0, "a  b\ta "), ("f", 1, "B a."), ("f", 2, "")], "file string, line_no bigint, line string")
    got = {r["word"]: r["cnt"] for r in WC.word_count(lines).collect()}
    assert got == {"a": 2, "b": 1, "B": 1, "a.": 1}


def test_word_count_keeps_unicode_spaces_inside_tokens(spark):
    # Made-up line with a no-break space, an ideographic space and a form feed.
    lines = spark.createDataFrame([("f", 0, "x\u00a0y z\u3000w\fv\r")], "file string, line_no bigint, line string")
    got = {r["word"]: r["cnt"] for r in WC.word_count(lines).collect()}
    assert got == {"x\u00a0y": 1, "z\u3000w": 1, "v": 1}


def test_in_adjacency_chunks_rebuild_the_lists(spark):
    # A hub (node 0) receiving 50 edges, with repeats, split into chunks of at most about 8.
    edges = [(s % 13, 0) for s in range(50)] + [(1, 2), (3, 2), (1, 2)]
    df = _edges(spark, edges)
    chunks = G.in_adjacency_chunks(df, max_len=8)
    sizes = [len(r["srcs"]) for r in chunks.where(F.col("id") == 0).collect()]
    assert 1 < len(sizes) <= 7 and sum(sizes) == 50
    whole = {r["id"]: (r["degree"], r["srcs"]) for r in G.in_adjacency(df, max_len=8).collect()}
    assert whole == {0: (50, sorted(s % 13 for s in range(50))), 2: (3, [1, 1, 3])}
    bag = sorted((r["src"], r["dst"]) for r in G.reverse_adjacency(chunks).collect())
    assert bag == sorted(edges)


def test_out_adjacency_from_chunks(spark):
    # A source (node 9) sending 40 edges with repeats, split into chunks of about 6.
    edges = [(9, d % 11) for d in range(40)] + [(1, 5), (1, 4)]
    whole = {r["id"]: (r["degree"], r["dsts"]) for r in G.out_adjacency(_edges(spark, edges), max_len=6).collect()}
    assert whole == {9: (40, sorted(d % 11 for d in range(40))), 1: (2, [4, 5])}


def test_curve_shape_names_the_rounds_that_rise(spark):
    costs = {"a": [9.0, 5.0, 4.0], "b": [9.0, 5.0, 6.0, 6.0], "c": [9.0, 9.0 - 1e-12, 3.0]}
    rows = [(name, t, cost) for name, curve in costs.items() for t, cost in enumerate(curve, 1)]
    shape = kmeans_plans.curve_shape(spark.createDataFrame(rows, "set_name string, iter int, cost double"))
    found = {r["set_name"]: (r["always_falls"], r["rising_rounds"]) for r in shape.collect()}
    assert found == {"a": (True, []), "b": (False, [3]), "c": (False, [])}


def test_hub_rows_are_dealt_over_partitions_before_the_degree_join(spark):
    # Node 0 sends all edges but one; 400 destinations, some of them twice.
    edges = [(0, i) for i in range(400)] + [(0, i) for i in range(50)] + [(1, 0)]
    df = _edges(spark, edges)
    messages = sorted((r["src"], r["dst"], r["out_degree"]) for r in G.adjacency_explode(df).collect())
    assert messages == sorted((s, d, 450 if s == 0 else 1) for s, d in edges)
    weights = {(r["src"], r["dst"]): r["w"] for r in G.edge_weights(df).collect()}
    assert len(weights) == 401 and weights[0, 0] == 2 / 450 and weights[0, 399] == 1 / 450 and weights[1, 0] == 1.0
    degrees = G.out_degree(df)
    salts = G.hub_salts(degrees, "degree")
    joined = G.join_per_node(df.selectExpr("src as id", "dst"), degrees, salts, "dst")
    sizes = [r["count"] for r in joined.where("id = 0").groupBy("salt").count().collect()]
    assert len(sizes) > 100 and max(sizes) < 20
