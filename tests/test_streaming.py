"""Incremental and streaming jobs: restarts, re-deliveries and batch boundaries.

All lines, file names and load times below are made up for the tests.
"""

from __future__ import annotations

import collections
import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from iterspark.sources import edges as E
from iterspark.streaming import counts as C

TEXT_SCHEMA = "file string, line_no bigint, line string"
EDGE_SCHEMA = "file string, line_no bigint, line string, loaded_at timestamp_ntz"


def _write(spark, rows, schema, path):
    """Drop one Parquet file into a watched folder, as an arriving file would."""
    names = [c.split()[0] for c in schema.split(",")]
    types = {"string": pa.string(), "bigint": pa.int64(), "timestamp_ntz": pa.timestamp("us")}
    fields = [pa.field(n, types[c.split()[1]]) for n, c in zip(names, schema.split(","))]
    columns = list(zip(*rows))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.table(columns, schema=pa.schema(fields)), path)


def _brute_words(rows):
    c = collections.Counter()
    for _, _, line in rows:
        c.update(w for w in line.replace("\t", " ").replace("\r", " ").replace("\f", " ").replace("\n", " ").split(" ") if w)
    return dict(c)


def test_word_count_stream_resumes_without_double_counting(spark, scratch):
    src = os.path.join(scratch, "text")
    part1 = [("a", 0, "x y  x"), ("a", 1, "Y\tx,"), ("a", 2, "")]
    part2 = [("b", 0, "x x z"), ("b", 1, "x y  x")]
    part3 = [("c", 0, "z\r")]
    _write(spark, part1, TEXT_SCHEMA, os.path.join(src, "p1.parquet"))
    _write(spark, part2, TEXT_SCHEMA, os.path.join(src, "p2.parquet"))
    root = os.path.join(scratch, "job")
    job = C.run_word_count_stream(spark, src, root, max_files_per_trigger=1)
    got = {r["word"]: r["cnt"] for r in C.word_count_table(job).collect()}
    assert got == _brute_words(part1 + part2)
    # A stopped job restarted on the same folder sees only the new file.
    _write(spark, part3, TEXT_SCHEMA, os.path.join(src, "p3.parquet"))
    job = C.run_word_count_stream(spark, src, root, max_files_per_trigger=1)
    job = C.run_word_count_stream(spark, src, root, max_files_per_trigger=1)
    got = {r["word"]: r["cnt"] for r in C.word_count_table(job).collect()}
    assert got == _brute_words(part1 + part2 + part3)


T0 = dt.datetime(2026, 3, 2, 8, 0, 0)
T1 = dt.datetime(2026, 3, 5, 9, 30, 0)
T2 = dt.datetime(2026, 3, 9, 23, 59, 59, 999999)

# Load 1: a file with comments, a CRLF line, an invalid line and a lone id.
LOAD1 = [
    ("e/f1", 0, "# header", T0),
    ("e/f1", 1, "# from to", T0),
    ("e/f1", 2, "1\t2", T0),
    ("e/f1", 3, "1\t3\r", T0),
    ("e/f1", 4, "2\tx", T0),
    ("e/f1", 5, "4", T0),
    ("e/f2", 2, "3\t2\t1", T0),
]
# Load 2: f1 delivered again (one line changed, one became invalid), f2 loaded twice.
LOAD2 = [
    ("e/f1", 2, "1\t2", T1),
    ("e/f1", 3, "1\t4", T1),
    ("e/f1", 4, "2\tx", T1),
    ("e/f1", 5, "4", T1),
    ("e/f3", 2, "5\t2", T1),
    ("e/f3", 2, "5\t2", T1),
    ("e/f3", 3, "-1\t2", T1),
]
LOAD3 = [("e/f1", 2, "1\t-2", T2), ("e/f4", 2, "6\t6", T2)]


def _expected_edges(rows):
    latest, first = {}, {}
    for f, n, line, t in rows:
        key = (f, n)
        first[key] = min(first.get(key, t), t)
        if key not in latest or t >= latest[key][1]:
            latest[key] = (line, t)
    out = {}
    for key, (line, _) in latest.items():
        text = line[:-1] if line.endswith("\r") else line
        parts = text.split("\t")
        if not text or text.startswith("#") or len(parts) < 2:
            continue
        if parts[0].isdigit() and parts[1].isdigit():
            out[key] = (int(parts[0]), int(parts[1]), first[key])
    return out


def _table(job):
    return {(r["file"], r["line_no"]): (r["src"], r["dst"], r["first_loaded_at"]) for r in job.edges().collect()}


def test_in_degree_stream_ignores_redeliveries_across_restarts(spark, scratch):
    src = os.path.join(scratch, "edges")
    _write(spark, LOAD1, EDGE_SCHEMA, os.path.join(src, "l1.parquet"))
    root = os.path.join(scratch, "job")
    C.run_in_degree_stream(spark, src, root)
    _write(spark, LOAD2, EDGE_SCHEMA, os.path.join(src, "l2.parquet"))
    job = C.run_in_degree_stream(spark, src, root, max_files_per_trigger=1)
    got = {r["id"]: r["degree"] for r in C.in_degree_table(job).collect()}
    # Latest copies of each (file, line_no): 1->2, 1->4, 3->2 (f2), 5->2 (f3), as in one pass over all lines.
    one_pass = E.edge_list(spark.createDataFrame(LOAD1 + LOAD2, EDGE_SCHEMA)).groupBy("dst").count()
    assert got == {2: 3, 4: 1} == {r["dst"]: r["count"] for r in one_pass.collect()}
    bad = {(r["file"], r["line_no"]): r["reason"] for r in C.quarantined_lines(job).collect()}
    assert bad == {("e/f1", 4): "bad_number", ("e/f1", 5): "field_count", ("e/f3", 3): "bad_number"}


def test_in_degree_stream_with_a_redelivery_window(spark, scratch):
    src = os.path.join(scratch, "edges")
    _write(spark, LOAD1, EDGE_SCHEMA, os.path.join(src, "l1.parquet"))
    _write(spark, LOAD2, EDGE_SCHEMA, os.path.join(src, "l2.parquet"))
    job = C.run_in_degree_stream(spark, src, os.path.join(scratch, "job"), max_files_per_trigger=1, redelivery_window="30 days")
    assert {r["id"]: r["degree"] for r in C.in_degree_table(job).collect()} == {2: 3, 3: 1}
