"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths decides how sequences are filled, and it has
at most ``capacity`` entries however large the corpus is.  The configuration
linear program over it (which mixes of lengths fill a sequence, and how often
each is used) is solved by multiplicative weights, pricing mixes with a knapsack
dynamic program; the solution is rounded down and best fit places what is left.
Spark then hands every piece its place by its rank among pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iterspark.llm.common import numbered, read, staged
from iterspark.llm.tokens import tokenizer

CAPACITY = 2048
TOKENIZER = "word_bpe_49k.json"
#: The linear program sees lengths in steps of capacity / CLASSES.
CLASSES = 128
ROUNDS = 1000
EPSILON = 0.2
#: Pieces up to capacity / FILLER stay out of the program and fill the gaps it leaves.
FILLER = 4


@dataclass
class Run:
    """``copies`` sequences with the same piece lengths."""

    copies: int
    lengths: list[int]
    free: int


def best_mix(values: np.ndarray, capacity: int) -> np.ndarray:
    """Knapsack: how many items of sizes 1, 2, ... to take so that their value is largest."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for c in range(1, capacity + 1):
        reach = values[: min(c, len(values))] + best[c - 1 :: -1][: min(c, len(values))]
        k = int(reach.argmax())
        best[c], last[c] = (reach[k], k + 1) if reach[k] > best[c - 1] else (best[c - 1], 0)
    mix, c = np.zeros(len(values), dtype=np.int64), capacity
    while c > 0:
        if last[c]:
            mix[last[c] - 1] += 1
        c -= max(int(last[c]), 1)
    return mix


def fractional_mixes(demand: np.ndarray, capacity: int) -> tuple[dict[tuple[int, ...], float], float]:
    """Solve min sum(x) with every class covered; also a lower bound on any packing.

    Multiplicative weights: the mix worth most at the current prices is used
    until it has served one of its classes in full, then prices of what it
    served fall.
    """
    open_ = demand > 0
    weights, served = np.where(open_, 1.0, 0.0), np.zeros(len(demand))
    used: dict[tuple[int, ...], float] = {}
    bound = 0.0
    for _ in range(ROUNDS):
        prices = np.divide(weights, demand, out=np.zeros(len(demand)), where=open_)
        mix = best_mix(prices, capacity)
        bound = max(bound, float(weights.sum() / (mix @ prices)))
        amount = float((demand[mix > 0] / mix[mix > 0]).min())
        key = tuple(mix.tolist())
        used[key] = used.get(key, 0.0) + amount
        gain = np.divide(mix * amount, demand, out=np.zeros(len(demand)), where=open_)
        served += gain
        weights *= np.exp(-EPSILON * gain)
        weights /= weights.max()
    scale = float(served[open_].mean())
    return {mix: x / scale for mix, x in used.items()}, bound


def fill(counts: np.ndarray, capacity: int) -> list[Run]:
    """Runs of sequences that hold ``counts[l]`` pieces of every length l."""
    left = counts.astype(np.int64).copy()
    runs: list[Run] = []
    step = max(1, capacity // CLASSES)
    classes = -(-np.arange(capacity + 1) // step)
    large = np.where(np.arange(capacity + 1) > capacity / FILLER, left, 0)
    demand = np.bincount(classes, weights=large, minlength=capacity // step + 1)[1 : capacity // step + 1]
    if demand.sum():
        mixes, _ = fractional_mixes(demand, capacity // step)
        longest = {c: min(c * step, capacity) for c in range(1, capacity // step + 1)}
        for mix, x in sorted(mixes.items(), key=lambda item: -item[1]):
            slots = [c + 1 for c, n in enumerate(mix) for _ in range(n)]
            # Classes round lengths up; the smallest place is left to best fit, which sees exact room.
            slots = slots[1:] if len(slots) > 1 else slots
            wanted = int(x)
            while wanted > 0:
                # Take the longest piece left of each class; repeat while the same lengths last.
                lengths: list[int] = []
                for c in slots:
                    length = longest[c]
                    while length > (c - 1) * step and left[length] - lengths.count(length) <= 0:
                        length -= 1
                    if length > (c - 1) * step:
                        lengths.append(length)
                if len(lengths) < len(slots):
                    break
                copies = min([wanted, *(int(left[n]) // lengths.count(n) for n in set(lengths))])
                for n in lengths:
                    left[n] -= copies
                for c in slots:
                    while longest[c] > (c - 1) * step and left[longest[c]] == 0:
                        longest[c] -= 1
                runs.append(Run(copies, lengths, capacity - sum(lengths)))
                wanted -= copies
    return best_fit(left, runs, capacity)


def best_fit(left: np.ndarray, runs: list[Run], capacity: int) -> list[Run]:
    """Place the pieces ``left``, longest first, each where least room remains; open new sequences if none fits."""
    by_room: list[list[Run]] = [[] for _ in range(capacity + 1)]
    for run in runs:
        by_room[run.free].append(run)
    some = np.array([bool(r) for r in by_room])
    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            room = length + int(some[length:].argmax())
            if some[room]:
                run = by_room[room].pop()
                some[room] = bool(by_room[room])
            else:
                run = Run(-(-n // (capacity // length)), [], capacity)
            each = min(run.free // length, max(1, n // run.copies))
            copies = min(run.copies, n)
            if copies < run.copies:
                rest = Run(run.copies - copies, list(run.lengths), run.free)
                by_room[rest.free].append(rest)
                some[rest.free] = True
                each = 1
            run = Run(copies, run.lengths + [length] * each, run.free - each * length)
            by_room[run.free].append(run)
            some[run.free] = True
            n -= copies * each
    return [run for same in by_room for run in same if run.lengths]


def places(runs: list[Run]) -> pd.DataFrame:
    """Where the pieces of each length go: by rank, ``copies`` pieces take the same offset in consecutive sequences."""
    rows, sequence = [], 0
    for run in runs:
        offset = 0
        for length in run.lengths:
            rows.append((length, run.copies, sequence, offset))
            offset += length
        sequence += run.copies
    table = pd.DataFrame(rows, columns=["length", "copies", "sequence", "offset"], dtype="int64")
    table = table.sort_values("length", kind="stable", ignore_index=True)
    table["rank"] = table.groupby("length")["copies"].cumsum() - table["copies"]
    return table


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` per piece of ``docs``.

    A document is its ids and then id 0; only one longer than ``capacity`` is cut.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(tokenizer_path).encode
        for batch in batches:
            at, found = [], []
            for i, ids in enumerate(encode(x.as_py() for x in batch.column("text"))):
                ids += b"\0\0\0\0"
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    at.append(i)
                    found.append((piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*found, strict=True)) or [[]] * 4
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            ids_of = batch.column("doc_id").take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids_of, *map(pa.array, columns, types)], names)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def packed(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Per piece of ``docs``: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A null text is an empty one and still takes its closing id.  Repeated rows
    are packed each.  The table of places that travels with the tasks has a few
    entries per length and mix, whatever the number of documents.
    """
    cut = staged(pieces(docs, tokenizer_path, capacity), "pack-pieces")
    histogram = cut.groupBy("length").agg(F.count("*").alias("n")).toPandas()
    counts = np.zeros(capacity + 1, dtype=np.int64)
    counts[histogram["length"].to_numpy(dtype=np.int64)] = histogram["n"].to_numpy(dtype=np.int64)
    table = places(fill(counts, capacity))
    first = np.searchsorted(table["length"].to_numpy(), np.arange(capacity + 2))
    ranks, sequences, offsets = (table[c].to_numpy() for c in ("rank", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, position: pd.Series) -> pd.DataFrame:
        lengths, positions = length.to_numpy(), position.to_numpy()
        spots = np.zeros(len(lengths), dtype=np.int64)
        for n in np.unique(lengths).tolist():
            own, low, high = lengths == n, first[n], first[n + 1]
            spots[own] = low + np.searchsorted(ranks[low:high], positions[own], side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[spots] + positions - ranks[spots], "offset": offsets[spots]})

    ranked = numbered(cut, ["length"], ["doc_id", "piece"], int(counts.sum()))
    return ranked.withColumn("place", place("length", "position")).select(*cut.columns, "place.*")


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens.

    The tokenizer file lies in ``tokenizer_dir``, by default $TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packed(read(spark, base_dir, "documents"), path)
