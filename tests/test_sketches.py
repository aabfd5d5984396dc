"""Bounded-memory summaries against exact answers, and clustering agreement against brute force."""

from __future__ import annotations

import collections


from iterspark.operators import graph as G
from iterspark.operators import sketches as S
from iterspark.operators import wordcount as WC
from iterspark.operators.stability import co_assignment
from iterspark.sources import edges as E
from iterspark.sources.tables import table


def test_distinct_nodes_within_error_bound(spark, small_dir):
    edges = E.edge_list(table(spark, small_dir, "edge_lines")).select("src", "dst")
    exact = G.node_set(edges).count()
    approx = S.approx_distinct_nodes(edges, rsd=0.01).first()["n"]
    assert abs(approx - exact) <= 0.04 * exact


def test_degree_quantiles_within_rank_error(spark, small_dir):
    edges = E.edge_list(table(spark, small_dir, "edge_lines")).select("src", "dst")
    degrees = sorted(r["degree"] for r in G.in_degree(edges).collect())
    m = len(degrees)
    for r in S.degree_quantiles(G.in_degree(edges), [0.5, 0.9, 0.99], accuracy=10_000).collect():
        # The returned value's rank lies within m / accuracy of the asked rank.
        lo = sum(1 for d in degrees if d < r["degree"])
        hi = sum(1 for d in degrees if d <= r["degree"])
        want = r["q"] * m
        assert lo - m / 10_000 - 1 <= want <= hi + m / 10_000 + 1


def test_heavy_hitters_bound_the_true_counts(spark, small_dir):
    lines = table(spark, small_dir, "text_lines")
    exact = {r["word"]: r["cnt"] for r in WC.word_count(lines).collect()}
    total = sum(exact.values())
    k = 50
    got = {r["word"]: r["cnt"] for r in S.heavy_hitters(WC.token_rows(lines), share=0.01, k=k).collect()}
    parts = table(spark, small_dir, "text_lines").rdd.getNumPartitions()
    slack = parts * total / (k + 1)
    for word, cnt in exact.items():
        if cnt > 0.01 * total + slack:
            assert word in got
    for word, cnt in got.items():
        assert exact[word] <= cnt <= exact[word] + slack


def test_co_assignment_matches_brute_force(spark):
    # Two made-up clusterings of twelve points: labels permuted, two points move.
    left = [0, 0, 0, 1, 1, 1, 2, 2, 2, 2, 1, 0]
    right = [5, 5, 5, 7, 7, 3, 3, 3, 3, 3, 7, 5]
    rows = [("a", "f", i, c) for i, c in enumerate(left)] + [("b", "f", i, c) for i, c in enumerate(right)]
    df = spark.createDataFrame(rows, "set_name string, file string, line_no bigint, cid int")
    got = {r["line_no"]: (r["matched"], r["stable"]) for r in co_assignment(df, "a", "b").collect()}
    table_ = collections.Counter(zip(left, right))
    match = {a: min((b for (x, b) in table_ if x == a), key=lambda b: (-table_[(a, b)], b)) for a in set(left)}
    want = {i: (match[a], right[i] == match[a]) for i, a in enumerate(left)}
    assert got == want
    assert sum(1 for _, s in got.values() if not s) == 1
