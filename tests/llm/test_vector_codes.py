"""Vector codes against the same rounds written with plain NumPy."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from iterspark.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(rows, parts, entries, rounds):
    """All results by direct distances between every part and every entry."""
    ids, whole = [r[0] for r in rows], np.array([[math.floor(1024 * float(np.float32(x))) for x in r[1]] for r in rows])
    cut = np.split(whole, parts, axis=1)
    first = np.argsort(ids, kind="stable")[:entries]
    books = [part[first] for part in cut]
    apart = lambda part, book: ((part[:, None] - book[None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        for part, book in zip(cut, books):
            nearest = apart(part, book).argmin(axis=1)
            for entry in set(nearest):
                own = part[nearest == entry]
                book[entry] = own.sum(axis=0) // len(own)
    last = [apart(part, book) for part, book in zip(cut, books)]
    codes = ["".join(f"{d[i].argmin():02x}" for d in last) for i in range(len(rows))]
    errors = [int(sum(d[i].min() for d in last)) for i in range(len(rows))]
    by_label = {}
    for row, error in zip(rows, errors):
        by_label[row[2]] = by_label.get(row[2], 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((i, c, e, by_label[r[2]], digest) for i, c, e, r in zip(ids, codes, errors, rows))


def test_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(0, 0.2, 12).tolist(), [None, 1, 2][i % 3], "x") for i in range(200)]
    rows += [(200 + i, rows[i][1], 1, "x") for i in range(20)]
    broken = [(900, None, 1, ""), (901, [None] * 12, 1, ""), (902, [math.nan] * 12, 1, ""), (903, [math.inf] * 12, None, "")]
    table = spark.createDataFrame(rows + broken, SCHEMA).repartition(5)
    for parts, entries, rounds in ((4, 16, 4), (3, 256, 2)):
        got = vector_codes.compressed(table, parts, entries, rounds).collect()
        assert sorted(map(tuple, got)) == plain(rows, parts, entries, rounds)


def test_wide_values_are_exact():
    rng = np.random.default_rng(5)
    part, book = rng.integers(-(2**27), 2**27, (40, 16)), rng.integers(-(2**27), 2**27, (9, 16))
    assert (vector_codes.distances(part, book) == ((part[:, None] - book[None]) ** 2).sum(axis=2)).all()


def test_no_vectors(spark):
    assert vector_codes.compressed(spark.createDataFrame([], SCHEMA)).count() == 0
