"""Short codes for vectors: each part of a vector is replaced by the number of a codebook entry.

Vectors are turned into integers and cut into equal consecutive parts.  Every
part position has its own codebook, improved over a few rounds: assign each part
to the nearest entry, then move the entry to the mean of its parts.

Distances come from value dictionaries.  A batch of vectors holds few distinct
integers per dimension, so the squared difference of each of them to all entries
is tabulated once; the distance of a part is then a sum of table rows picked by
the vector's dictionary codes.  All arithmetic is on integers, so results do not
depend on how Spark deals the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from iterspark.llm.common import read, staged

SCALE, PARTS, ENTRIES, ROUNDS = 1024, 4, 256, 4
#: Greatest integer component: squared differences over 128 dimensions still fit in 64 bits.
LARGEST = 2**27
#: Vectors per pass of a task; a part's distances to all entries are held for so many at once.
BATCH = 4096


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` per component; a component too large to square exactly is an error."""
    def one(x: Column) -> Column:
        value = F.floor(x.cast("double") * F.lit(float(scale)))
        return F.when(F.abs(x) <= LARGEST / scale, value).otherwise(F.raise_error(F.lit("vector component out of range")))

    return F.transform(vector, one)


def usable(vector: Column) -> Column:
    """True for vectors whose components are all finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return vector.isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False))


def distances(part: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``part`` to every entry of ``book``."""
    spread = max(int(abs(part).max(initial=0)), int(abs(book).max(initial=0))) * 2
    small = spread * spread * part.shape[1] < 2**31
    total = np.zeros((len(part), len(book)), np.int32 if small else np.int64)
    for column, entries in zip(part.T, book.T):
        values, codes = np.unique(column, return_inverse=True)
        table = np.square(values[:, None] - entries[None, :]).astype(total.dtype)
        total += table[codes]
    return total


def _parts(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per part position: its number, the parts, their nearest entries and the distances to them."""
    lists = batch.column("whole")
    width = books.shape[0] * books.shape[2]
    if any(length != width for length in lists.value_lengths().unique().to_pylist()):
        raise ValueError(f"all vectors must have {width} components")
    values = lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), books.shape[0], books.shape[2])
    for number, book in enumerate(books):
        part = values[:, number]
        apart = distances(part, book)
        nearest = apart.argmin(axis=1)  # the first of equal minima
        yield number, part, nearest, apart[np.arange(len(part)), nearest].astype(np.int64)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            yield batch.slice(start, BATCH)


def improved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round; entries without parts stay.

    Tasks add up their own parts first, so one row per entry and task is shuffled.
    """
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros((parts, entries), np.int64)
        total = np.zeros((parts, entries, width), np.int64)
        for batch in _pieces(batches):
            for number, part, nearest, _ in _parts(batch, books):
                count[number] += np.bincount(nearest, minlength=entries)
                np.add.at(total[number], nearest, part)
        part, entry = count.nonzero()
        found = [part, entry, count[part, entry], *total[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["part", "entry", "n", *sum_names])

    sum_names = [f"s{i}" for i in range(width)]
    schema = "part long, entry long, n long, " + ", ".join(f"{name} long" for name in sum_names)
    added = vectors.select("whole").mapInArrow(sums, schema).groupBy("part", "entry").agg(
        F.sum("n").alias("n"), *[F.sum(name).alias(name) for name in sum_names]
    )
    books = books.copy()
    for row in added.collect():  # at most one row per codebook entry
        books[row["part"], row["entry"]] = [row[name] // row["n"] for name in sum_names]
    return books


def trained(vectors: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks of ``vectors(vec_id, whole)`` as an array by part, entry and place in the part.

    They start as the parts of the vectors with the smallest ids; with fewer
    vectors than ``entries``, codebooks are shorter.
    """
    first = [row["whole"] for row in vectors.orderBy(F.asc_nulls_last("vec_id"), "whole").limit(entries).collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    if len({len(v) for v in first}) > 1 or len(first[0]) % parts:
        raise ValueError(f"vectors must have equal lengths that {parts} parts divide")
    books = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = improved(vectors, books)
    return books


def encoded(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error``: nearest entries as two hex digits each, and the squared distance to them."""

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            nearest, error = np.zeros((batch.num_rows, len(books)), np.uint8), np.zeros(batch.num_rows, np.int64)
            for number, _, entry, apart in _parts(batch, books):
                nearest[:, number] = entry
                error += apart
            code = [row.tobytes().hex() for row in nearest]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(code, pa.string()), pa.array(error)],
                ["vec_id", "label", "code", "error"],
            )

    fields = [vectors.schema["vec_id"], vectors.schema["label"]]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields) + ", code string, error long"
    return vectors.select("vec_id", "label", "whole").mapInArrow(codes, schema)


def compressed(
    embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` for ``embeddings(vec_id, embedding, label)``.

    ``label_error`` adds up the errors of all vectors with the same label (nulls
    are one label); the last column is a digest of the final codebooks.  Rows
    without a vector, or with null or non-finite components, are left out; repeated
    rows each get a code; an empty table gives an empty result.  Other columns are
    ignored.  Vectors of unequal length and components beyond 131,072 are errors.
    """
    if not 1 <= entries <= 256:
        raise ValueError("codes have two hex digits per part, so a codebook holds 1 to 256 entries")
    kept = embeddings.where(usable(F.col("embedding")))
    vectors = staged(kept.select("vec_id", "label", whole_numbers(F.col("embedding"), scale).alias("whole")), "whole-vectors")
    books = trained(vectors, parts, entries, rounds)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = staged(encoded(vectors, books), "vector-codes")
    errors = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of all embeddings."""
    return compressed(read(spark, base_dir, "embeddings"))
