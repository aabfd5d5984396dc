"""Score text quality with a factorisation machine over hashed words and text structure.

The machine adds to a linear model a low-rank weight for every pair of features,
summed in linear time: 1/2 * sum_f ((sum_i v_if x_i)^2 - sum_i (v_if x_i)^2).
It learns from a bounded sample of labelled documents and scores every whole text
inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iterspark.llm.common import read, staged
from iterspark.llm.hashing import word_hashes

#: Labelled documents to learn from at most; those with the smallest hashes of their ids.
SAMPLE = 8_000
BUCKETS, RANK = 1 << 15, 6
EPOCHS, BATCH, RATE, DECAY = 6, 64, 0.1, 1e-5
#: Structure statistics are cut into so many levels, each a feature of its own.
LEVELS = 16
N_STATISTICS = 8


def features(text: str | None, n_chars: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a text's features: words, then one level per statistic."""
    text = text or ""
    hashes = word_hashes(text)
    slots, counts = np.unique(hashes >> np.uint64(49), return_counts=True)
    values = np.log1p(counts)
    values = values / max(float(np.linalg.norm(values)), 1e-9)
    raw, n = text.encode(), max(len(hashes), 1)
    size = max(len(text), 1)
    plain = len(raw.translate(None, b"#*$%&|<>"))
    shares = (
        (len(raw) - plain) / n,
        raw.count(b"!") / n,
        (len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))) / size,
        (len(raw) - len(raw.translate(None, b"0123456789"))) / size,
        1 - len(np.unique(hashes)) / n,
        size / n / 20,
    )
    levels = [min(int(LEVELS * share**0.5), LEVELS - 1) for share in shares]
    levels += [min(int(np.log2(len(hashes) + 1)), LEVELS - 1), min(int(np.log2((n_chars or 0) + 1)) if (n_chars or 0) > 0 else 0, LEVELS - 1)]
    places = BUCKETS + np.arange(N_STATISTICS) * LEVELS + levels
    return np.append(slots.astype(np.int64), places), np.append(values, np.full(N_STATISTICS, 0.5))


class FactorisationMachine:
    """Logistic factorisation machine trained by AdaGrad."""

    def __init__(self, size: int, seed: int = 1):
        self.bias = 0.0
        self.linear = np.zeros(size)
        self.factors = np.random.default_rng(seed).normal(0, 0.01, (size, RANK))

    def _forward(self, index: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = self.factors[index] * value[:, None]
        sums = np.add.reduceat(parts, starts)
        pairs = 0.5 * (sums**2 - np.add.reduceat(parts**2, starts)).sum(axis=1)
        total = self.bias + np.add.reduceat(self.linear[index] * value, starts) + pairs
        return 1 / (1 + np.exp(-np.clip(total, -30, 30))), parts, sums

    def score(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The probability of label 1 per row of (indices, values)."""
        if not rows:
            return np.zeros(0)
        starts = np.cumsum([0, *(len(r[0]) for r in rows[:-1])])
        return self._forward(np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows]), starts)[0]

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 2) -> None:
        """Learn from rows of (indices, values) and 0/1 labels."""
        random = np.random.default_rng(seed)
        seen_linear, seen_factors, seen_bias = np.full(len(self.linear), 1e-6), np.full(self.factors.shape, 1e-6), 1e-6
        for _ in range(EPOCHS):
            order = random.permutation(len(rows))
            for at in range(0, len(order), BATCH):
                own = order[at : at + BATCH]
                sizes = np.array([len(rows[i][0]) for i in own])
                starts = np.cumsum(sizes) - sizes
                index, value = (np.concatenate([rows[i][k] for i in own]) for k in (0, 1))
                scores, parts, sums = self._forward(index, value, starts)
                error = np.repeat((scores - labels[own]) / len(own), sizes)
                used, place = np.unique(index, return_inverse=True)
                step = np.bincount(place, error * value, len(used)) + DECAY * self.linear[used]
                seen_linear[used] += step**2
                self.linear[used] -= RATE * step / np.sqrt(seen_linear[used])
                slopes = (error * value)[:, None] * (np.repeat(sums, sizes, axis=0) - parts)
                steps = np.stack([np.bincount(place, slopes[:, f], len(used)) for f in range(RANK)], axis=1)
                steps += DECAY * self.factors[used]
                seen_factors[used] += steps**2
                self.factors[used] -= RATE * steps / np.sqrt(seen_factors[used])
                step = float((scores - labels[own]).mean())
                seen_bias += step**2
                self.bias -= RATE * step / seen_bias**0.5


def trained(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """A machine that learnt ``labels(doc_id, label)`` from at most SAMPLE of the ``docs``."""
    known = labels.where("doc_id is not null and label in (0, 1)").dropDuplicates(["doc_id"])
    chosen = staged(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE), "sample")
    texts = docs.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id").select("text", "n_chars", F.col("label").cast("int"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py(), n.as_py()) for t, n in zip(batch["text"], batch["n_chars"], strict=True)]
            columns = [pa.array([f[k] for f in found], pa.list_(kind)) for k, kind in ((0, pa.int64()), (1, pa.float64()))]
            yield pa.RecordBatch.from_arrays([*columns, batch["label"]], ["index", "value", "label"])

    sample = texts.mapInArrow(extract, "index array<long>, value array<double>, label int").toArrow()
    rows = [(np.asarray(i.values), np.asarray(v.values)) for i, v in zip(sample["index"], sample["value"], strict=True)]
    machine = FactorisationMachine(BUCKETS + N_STATISTICS * LEVELS)
    order = np.argsort([hash((len(i), float(v.sum()))) for i, v in rows], kind="stable")
    machine.fit([rows[k] for k in order], sample["label"].to_numpy()[order] if rows else np.zeros(0))
    return machine


def scored(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """``doc_id, score`` per row of ``docs``; null and empty texts are scored by their structure."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows = [features(t.as_py(), n.as_py()) for t, n in zip(part["text"], part["n_chars"], strict=True)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(machine.score(rows), pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.col("n_chars").cast("long"))
    return rows.mapInArrow(score, "doc_id long, score double")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the documents, by their ids, is never learnt from."""
    docs = read(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read(spark, base_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return scored(docs, trained(docs, labels)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
