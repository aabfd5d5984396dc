"""Deal a corpus into a few shards of near equal bytes that never split a group of equal texts.

Texts fall into hash buckets; a bucket is the atomic unit, so equal texts stay
together.  Over the ordered bucket sizes the smallest capacity that suffices is
found by binary search with a greedy check, and the shards are cut there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iterspark.llm.common import numbered, read, staged

#: Hash buckets: the driver handles this many sums however large the corpus is.
BUCKETS = 65_536


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity with which ``shards`` contiguous runs hold all ``sizes``."""
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])

    def enough(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = int(np.searchsorted(ends, ends[at] + capacity, side="right")) - 1
        return at == len(sizes)

    low, high = int(max(sizes.max(initial=0), -(-ends[-1] // shards))), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if enough(middle) else (middle + 1, high)
    return low


def cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """First bucket of shards 1, 2, ...: no shard exceeds the smallest capacity.

    Within that capacity a shard ends where it is nearest to an even share of
    what is left, but never so early that the rest would not fit.
    """
    capacity = smallest_capacity(sizes, shards)
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    # From the back: the earliest start from which the last k shards suffice.
    earliest = [len(sizes)]
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - capacity, side="left")))
    at, found = 0, []
    for left in range(shards, 1, -1):
        share = ends[at] + (ends[-1] - ends[at]) / left
        even = int(np.searchsorted(ends, share))
        if even > at and share - ends[even - 1] < ends[min(even, len(sizes))] - share:
            even -= 1
        most = int(np.searchsorted(ends, ends[at] + capacity, side="right")) - 1
        at = max(at, min(most, max(even, earliest[left - 1])))
        found.append(at)
    return found


def sharded(docs: DataFrame, shards: int) -> DataFrame:
    """Per row of ``docs``: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus 1; a null text counts as empty.
    ``slot`` numbers a shard's rows from 0 without gaps.  A group of equal texts
    larger than an even share fills a shard alone.
    """
    text = F.coalesce("text", F.lit(""))
    rows = staged(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(BUCKETS)).cast("int").alias("bucket"),
        ),
        "shard-sizes",
    )
    sums = rows.groupBy("bucket").agg(F.sum("size").alias("size"), F.count("*").alias("n")).toPandas()
    sizes = np.zeros(BUCKETS, dtype=np.int64)
    sizes[sums["bucket"].to_numpy(dtype=np.int64)] = sums["size"].to_numpy(dtype=np.int64)
    starts = F.array(*[F.lit(c) for c in cuts(sizes, shards)]).cast("array<int>")
    shard = F.size(F.filter(starts, lambda c: c <= F.col("bucket")))
    dealt = rows.select("doc_id", "size", "text_crc32", shard.alias("shard"))
    return numbered(dealt, ["shard"], ["doc_id", "text_crc32"], int(sums["n"].sum())).withColumnRenamed("position", "slot")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    return sharded(read(spark, base_dir, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
