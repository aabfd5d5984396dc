"""Near-duplicate documents: Jaccard similarity of word shingles, found by MinHash and confirmed exactly.

One pass hashes each document's shingle set once into bins (one-permutation
hashing); empty bins borrow from a random filled one (optimal densification).
Bins are banded into buckets.  In a bucket all members are compared with two hubs,
stars instead of all pairs.  One hub is the member that shares most buckets with
others: in a family of copies that is the text they were made from, which links to
all of them even where they no longer resemble each other.  Buckets whose members
stay apart are split by further bins, and each part gets hubs of its own, until every
part is one component.  Each round thus compares no more pairs than twice its members.
Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iterspark.llm.common import read, staged
from iterspark.llm.components import components
from iterspark.llm.hashing import STEP, mixed, windows, word_hashes

SHINGLE = 5
#: Links need 100 * |intersection| >= SIMILAR * |union|.
SIMILAR = 75
#: Bins that split a bucket whose members stay apart; twice as many in each later round.
SPLIT = 2
BINS, BAND = 128, 4  # 32 buckets each: a pair at the threshold shares none with probability 5e-6

_STARTS = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)
#: For each bin, all bins in a random order of its own: an empty bin takes the first filled one.
_ORDER = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)


def shingles(text: str | None) -> np.ndarray:
    """The sorted set of 64-bit hashes of the text's shingles."""
    return np.unique(windows(word_hashes(text), SHINGLE))


def bins(found: np.ndarray) -> np.ndarray:
    """The least hash in each bin of a non-empty sorted shingle set."""
    ends = np.append(np.searchsorted(found, _STARTS), len(found))
    filled = ends[1:] > ends[:-1]
    source = np.arange(BINS)
    empty = np.flatnonzero(~filled)
    order = _ORDER[empty]
    source[empty] = order[np.arange(len(empty)), filled[order].argmax(axis=1)]
    return found[ends[source]]


def buckets(least: np.ndarray) -> np.ndarray:
    """One bucket per band of bins."""
    least = least.reshape(-1, BAND)
    total = np.arange(len(least), dtype=np.uint64)
    for k in range(BAND):
        total = total * STEP + least[:, k]
    return mixed(total).view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_id, buckets, bins`` per row; equal ``set_id`` means equal shingle sets."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, all_buckets, all_bins = [], [], [], []
            for text in batch.column("text"):
                found = shingles(text.as_py())
                sizes.append(len(found))
                ids.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                least = bins(found) if len(found) else None
                all_buckets.append(None if least is None else buckets(least))
                all_bins.append(None if least is None else mixed(least).astype(np.uint32).view(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                    pa.array(all_buckets, pa.list_(pa.int64())), pa.array(all_bins, pa.list_(pa.int32())),
                ],
                ["doc_id", "n_shingles", "set_id", "buckets", "bins"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(sign, "doc_id long, n_shingles long, set_id binary, buckets array<long>, bins array<int>")


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs(a, b, ...)`` with ``text_a`` and ``text_b``; rows of one ``a`` come together."""
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    return pairs.join(second, "b").join(first, "a")


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs(a, b)`` that are similar enough on their full shingle sets."""

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, own = None, np.array([], dtype=np.uint64)
        for batch in batches:
            good = []
            for text_a, text_b in zip(batch.column("text_a"), batch.column("text_b"), strict=True):
                if (text := text_a.as_py()) != last:
                    last, own = text, shingles(text)
                other = shingles(text_b.as_py())
                common = len(np.intersect1d(own, other, assume_unique=True))
                good.append(100 * common >= SIMILAR * (len(own) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return with_texts(pairs, texts).select("a", "b", "text_a", "text_b").mapInArrow(test, "a long, b long")


def hubs(members: DataFrame) -> DataFrame:
    """``bucket, hub`` with two hubs per bucket of ``members(bucket, id, label)``.

    A hub is ``(id, label)``: the smallest id, and the member whose buckets hold most
    others.  A bucket in which both are the same has one.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    shared = members.join(sizes, "bucket").groupBy("id").agg(F.sum("size").alias("shared"))
    rated = members.join(shared, "id").groupBy("bucket").agg(
        F.min(F.struct("id", "label")).alias("first"), F.max_by(F.struct("id", "label"), F.struct("shared", "id")).alias("central")
    )
    return rated.select("bucket", F.explode(F.array_distinct(F.array("first", "central"))).alias("hub"))


def apart(members: DataFrame) -> DataFrame:
    """Members of buckets that hold more than one ``label``."""
    several = members.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    return members.join(several.select("bucket"), "bucket", "left_semi")


def similar_sets(members: DataFrame, signed: DataFrame, docs: DataFrame) -> DataFrame:
    """``node, component`` over the links among ``members(bucket, id)``; ``signed(doc_id, bins)`` has their bins.

    Each round compares every bucket's members with its hubs, then drops hubs and
    buckets that are of one component, and splits the others.
    """
    members = staged(apart(members.withColumn("label", F.col("id"))), "members")
    ids = staged(members.select(F.col("id").alias("doc_id")).distinct(), "member-ids")
    texts = staged(docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id"), "member-texts")
    links, tested, split_by, used = None, None, SPLIT, 0
    while True:
        centres = staged(hubs(members), "hubs")
        pairs = (
            members.join(centres, "bucket")
            .where("label <> hub.label")
            .select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b"))
            .distinct()
        )
        pairs = staged(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"), "pairs")
        found = staged(confirmed(pairs, texts), "similar")
        tested = pairs if tested is None else tested.union(pairs)
        if links is None or not found.isEmpty():
            links = found if links is None else links.union(found)
            labels = staged(components(links), "labels")
        named = labels.withColumnsRenamed({"node": "id", "component": "label"})
        met = centres.select("bucket", F.col("hub.id").alias("id"))
        rest = members.select("bucket", "id").join(met, ["bucket", "id"], "left_anti").join(named, "id", "left")
        rest = staged(apart(rest.select("bucket", "id", F.coalesce("label", "id").alias("label"))), "members")
        if rest.isEmpty():
            return labels
        start = F.pmod(F.col("bucket") + F.lit(used), F.lit(BINS)).cast("int") + 1
        part = F.xxhash64("bucket", F.slice(F.concat("bins", "bins"), start, F.lit(split_by)))
        own = signed.select(F.col("doc_id").alias("id"), "bins")
        members = staged(apart(rest.join(own, "id").select(part.alias("bucket"), "id", "label")), "members")
        if members.isEmpty():
            return labels
        used, split_by = used + split_by, min(2 * split_by, BINS)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id reachable over links; rows whose id it is
    are kept.  Texts without words, null ones included, link with nothing.  Rows
    that share an id are one document; a row without an id is its copies' and is
    not kept unless it has no words.
    """
    signed = staged(signatures(docs), "signatures")
    classes = staged(
        signed.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("class_id")), "classes"
    )
    first = classes.withColumnRenamed("class_id", "doc_id")
    own = signed.join(first, ["doc_id", "set_id"], "left_semi").dropDuplicates(["doc_id"])
    labels = similar_sets(own.select(F.explode("buckets").alias("bucket"), F.col("doc_id").alias("id")), own, docs)
    classes = staged(
        classes.join(labels, classes["class_id"] == labels["node"], "left").select("set_id", F.coalesce("component", "class_id").alias("component_id")),
        "class-components",
    )
    return signed.join(classes, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.col("set_id").isNull()).alias("kept"),
    )


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether it stands for the group."""
    return near_duplicates(read(spark, base_dir, "documents"))


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that another one of their group stands for."""
    gone = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(staged(gone, "copies"), "doc_id", "left_anti").select(docs.columns)
