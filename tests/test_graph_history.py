"""PageRank over link lists that change from load to load, on small made-up lines."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from iterspark.plans import graph
from iterspark.sources import edges as E
from oracle import assert_same, duck

SCHEMA = "file string, line_no long, line string, loaded_at timestamp_ntz"
DAY = [dt.datetime(2026, 3, d, 12) for d in range(1, 15)]
#: File, load time and links; the second load of "a" replaces its first line, "c" has none.
LOADS = [
    ("c", DAY[0], ["# empty", "x"]),
    ("a", DAY[1], ["1\t2", "2\t3", "3\t1", "4\t1"]),
    ("b", DAY[3], ["1\t3", "5\t1", "3\t5"]),
    ("b", DAY[3], ["1\t3", "5\t1", "3\t5"]),
    ("a", DAY[9], ["6\t2", "2\t3", "3\t1", "gone"]),
]


def lines(spark, loads=LOADS):
    rows = [(file, at, line, loaded) for file, loaded, held in loads for at, line in enumerate(held)]
    return spark.createDataFrame(rows, SCHEMA)


def links_until(day):
    """The edge list after all loads up to the end of a day."""
    latest = {(file, at): line for file, loaded, held in LOADS if loaded.date() <= day for at, line in enumerate(held)}
    return sorted(tuple(map(int, line.split("\t"))) for line in latest.values() if "\t" in line)


def test_versions_give_the_edge_list_of_any_day(spark):
    versions = E.edge_versions(lines(spark))
    for moment in DAY:
        got = sorted(tuple(r) for r in E.edges_at(versions, F.lit(moment).cast("timestamp_ntz")).collect())
        assert got == links_until(moment.date()), moment


@pytest.mark.parametrize("loads", [LOADS, LOADS[:4]], ids=["two graphs", "nothing a week old"])
def test_week_change_matches_sql(spark, scratch, loads):
    loads = loads[1:]
    lines(spark, loads).coalesce(1).write.parquet(os.path.join(scratch, "parts"))
    (part,) = [f for f in os.listdir(os.path.join(scratch, "parts")) if f.endswith(".parquet")]
    os.link(os.path.join(scratch, "parts", part), os.path.join(scratch, "edge_lines.parquet"))
    found = graph.pagerank_week_change(spark, scratch)
    assert_same(found, duck(scratch), graph.PAGERANK_WEEK_CHANGE_SQL)
    assert (found.where("rank_before is not null").count() > 0) == (len(loads) == 4)


def plain_refreshes(beta, epsilon):
    """The same record by dictionaries."""
    ranks, log = None, []
    for day in sorted({loaded.date() for _, loaded, _ in LOADS}):
        links = links_until(day)
        nodes = {n for link in links for n in link}
        if not nodes:
            continue
        share, out = 1 / len(nodes), {n: sum(a == n for a, _ in links) for n in nodes}
        fresh = {n: share if out[n] else 0.0 for n in nodes}
        ranks = {n: (ranks or {}).get(n, fresh[n]) for n in nodes}
        for rounds in range(1, 101):
            c = {b: (1 - beta) * share for _, b in links}
            for a, b in links:
                c[b] += beta * ranks[a] / out[a]
            leak = (1 - sum(c.values())) * share
            new = {n: c[n] + leak if n in c else 0.0 for n in nodes}
            change = max(abs(new[n] - ranks[n]) for n in nodes)
            ranks = new
            if change < epsilon:
                break
        log.append((day, len(nodes), rounds, pytest.approx(change, abs=1e-12)))
    return log
