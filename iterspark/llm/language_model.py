"""Score texts with a byte-level language model: prediction by partial matching (PPM).

Every byte of a text is predicted from the longest context of up to ``ORDER`` bytes
that the training texts have.  Contexts reach across words.  Where a context has
never seen the byte, its escape is paid and the next shorter context predicts, without
the bytes that the longer one has seen.  A text is read as its lower-cased words with one
blank between, then an end.

The trie of contexts holds every context of all training texts and is never in one place.
Texts lie in blocks; a block asks once for each distinct gram (a context and its byte),
grams are priced where the contexts with the same last three bytes are, and the
answers go back to the block.

Null texts are empty, and an empty text is scored by its end alone; texts are read whole,
whatever their length.  Repeated rows are scored and learnt from once each.  Without
training rows all bytes are equally likely; an empty table gives an empty result.
Columns other than ``doc_id`` and ``text`` do not matter.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from iterspark.llm.common import read, staged

#: Bytes of context, at least 3.
ORDER = 5
#: What an escape takes from the count of each byte that a context has seen.
DISCOUNT = 0.5
#: A block is closed once its texts have so many bytes.
BLOCK_BYTES = 32_000_000
#: Distinct grams that one task prices, on average.
GRAMS_PER_TASK = 1_000_000
#: Words that make up at least one in so many travel with the tasks, so there are never more of them.
FREQUENT_SHARE = 500_000

END = b"\n"
#: Texts are cut into pieces of so many bytes while their grams are read.
PIECE = 1_000_000
#: Greater than every gram.
LAST = np.iinfo(np.int64).max


def grams(text: bytes) -> Iterator[np.ndarray]:
    """For each byte of ``text`` the ORDER bytes before it and the byte itself as one number, piece by piece."""
    padded = np.frombuffer(END * ORDER + text, np.uint8)
    for start in range(0, len(text), PIECE):
        piece = padded[start : start + PIECE + ORDER].astype(np.int64)
        n = len(piece) - ORDER
        codes = piece[:n].copy()
        for i in range(1, ORDER + 1):
            codes <<= 8
            codes |= piece[i : n + i]
        yield codes


def ends_with(codes: np.ndarray, n_bytes: int) -> np.ndarray:
    """The last ``n_bytes`` bytes of every gram."""
    return codes & ((1 << 8 * n_bytes) - 1)


def summed(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, with the sums of ``n``."""
    distinct, place = np.unique(codes, return_inverse=True)
    return distinct, np.bincount(place, n, len(distinct))


def gathered_grams(texts: Iterable[bytes]) -> Iterator[np.ndarray]:
    """The grams of all texts in arrays of a few PIECEs, so that short texts are not handled one by one."""
    waiting, size = [], 0
    for text in texts:
        for piece in grams(text):
            waiting.append(piece)
            size += len(piece)
            if size >= 4 * PIECE:
                yield np.concatenate(waiting)
                waiting, size = [], 0
    if waiting:
        yield np.concatenate(waiting)


def counted(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of the texts and how often they occur; memory follows the distinct ones."""
    codes, n = np.zeros(0, np.int64), np.zeros(0)
    for gathered in gathered_grams(texts):
        new, times = np.unique(gathered, return_counts=True)
        codes, n = summed(np.concatenate([codes, new]), np.concatenate([n, times]))
    return codes, n.astype(np.int64)


class Contexts:
    """All contexts of one length: what they have seen, and what they exclude from the next shorter ones."""

    def __init__(self, codes: np.ndarray, n: np.ndarray, shorter: Contexts | None):
        self.codes, self.n = np.append(codes, LAST), np.append(n, 0.0)
        context, place = np.unique(codes >> 8, return_inverse=True)
        sums = lambda values: np.append(np.bincount(place, values, len(context)), 0.0)
        self.context, self.total, self.kinds = np.append(context, LAST), sums(n), sums(np.ones(len(n)))
        self.excluded = np.zeros(len(self.context))
        if shorter is not None:
            length = shorter.length + 1
            self.excluded = sums(shorter.n[np.searchsorted(shorter.codes, ends_with(codes, length))])
        self.length = 0 if shorter is None else shorter.length + 1


class ContextTrie:
    """Prices grams whose contexts are all here.

    ``codes, n`` count training grams; ``short_codes, short_n`` count the last three
    bytes of the grams of all training texts.
    """

    def __init__(self, codes: np.ndarray, n: np.ndarray, short_codes: np.ndarray, short_n: np.ndarray):
        self.levels: list[Contexts] = []
        for length in range(ORDER + 1):
            known = (short_codes, short_n) if length < 3 else (codes, n)
            counts = summed(ends_with(known[0], length + 1), known[1])
            self.levels.append(Contexts(*counts, self.levels[-1] if self.levels else None))

    def chances(self, codes: np.ndarray) -> np.ndarray:
        """The log10 probability of each gram's last byte after the bytes before it."""
        chance = np.zeros(len(codes))
        left = np.arange(len(codes))
        excluded, excluded_kinds = np.zeros(len(codes)), np.zeros(len(codes))
        for level in reversed(self.levels):
            wanted = ends_with(codes[left], level.length + 1)
            context = np.searchsorted(level.context, wanted >> 8)
            met = level.context[context] == wanted >> 8
            total, kinds = level.total[context] - excluded, level.kinds[context] - excluded_kinds
            place = np.searchsorted(level.codes, wanted)
            seen = level.codes[place] == wanted
            chance[left[seen]] += np.log10((level.n[place[seen]] - DISCOUNT) / total[seen])
            escapes = met & ~seen & (kinds > 0)
            chance[left[escapes]] += np.log10(DISCOUNT * kinds[escapes] / total[escapes])
            excluded = np.where(met, level.excluded[context], 0)[~seen]
            excluded_kinds = np.where(met, level.kinds[context], 0)[~seen]
            left = left[~seen]
        chance[left] -= np.log10(256 - excluded_kinds)
        return chance


def text_blocks(docs: DataFrame, training: Column) -> DataFrame:
    """``row, block, doc_id, training, text``: words as the model reads them, in blocks of about BLOCK_BYTES."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = None, 0
        for batch in batches:
            texts = [b" ".join((text.as_py() or "").encode().lower().split()) + END for text in batch["text"]]
            numbers = []
            for row, text in zip(batch["row"].to_pylist(), texts, strict=True):
                if block is None or size >= BLOCK_BYTES:
                    block, size = row, 0
                size += len(text)
                numbers.append(block)
            columns = [batch["row"], pa.array(numbers, pa.int64()), batch["doc_id"], batch["training"], pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "block", "doc_id", "training", "text"])

    learnt = F.coalesce(training, F.lit(False)).alias("training")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), learnt, "text")
    return rows.mapInArrow(blocks, "row long, block long, doc_id long, training boolean, text binary")


def block_grams(texts: DataFrame) -> DataFrame:
    """``block, gram, n``: the grams of each block and how often its training texts have them.

    A gram may have several rows in a block.
    """

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, learnt = batch["block"].to_numpy(), batch["training"].to_numpy(zero_copy_only=False)
            for block in np.unique(blocks):
                inside = blocks == block
                read = lambda rows: (batch["text"][int(i)].as_py() for i in np.flatnonzero(rows))
                known, n = counted(read(inside & learnt))
                other, _ = counted(read(inside & ~learnt))
                other = np.setdiff1d(other, known, assume_unique=True)
                codes, n = np.concatenate([known, other]), np.concatenate([n, np.zeros(len(other), np.int64)])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), block)), pa.array(codes), pa.array(n)], ["block", "gram", "n"])

    return texts.select("block", "training", "text").mapInArrow(distinct, "block long, gram long, n long")


def gram_chances(counts: DataFrame) -> DataFrame:
    """``gram, chance``: the log10 probability of every gram of ``counts`` (``gram, n``).

    Contexts of up to two bytes travel with the tasks: they have at most 256 ** 3
    grams.  Longer ones are found in the task that has their last three bytes.
    """
    short = counts.where("n > 0").groupBy(F.col("gram").bitwiseAND(0xFFFFFF).alias("gram")).agg(F.sum("n").alias("n")).toArrow()
    shared = counts.sparkSession.sparkContext.broadcast((short["gram"].to_numpy(), short["n"].to_numpy()))

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(batch["gram"].to_numpy(), batch["n"].to_numpy()) for batch in batches]
        if not parts:
            return
        codes, n = (np.concatenate(column) for column in zip(*parts, strict=True))
        trie = ContextTrie(codes[n > 0], n[n > 0], *shared.value)
        for start in range(0, len(codes), PIECE):
            piece = codes[start : start + PIECE]
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(trie.chances(piece), pa.float32())], ["gram", "chance"])

    tasks = counts.count() // GRAMS_PER_TASK + 1
    context = F.shiftright("gram", 8).bitwiseAND(0xFFFFFF)
    return counts.repartition(tasks, context).mapInArrow(price, "gram long, chance float")


def byte_scores(texts: DataFrame) -> DataFrame:
    """``row, score``: the log10 probability of every text of ``text_blocks``."""
    # One row per gram carries the blocks that ask for it, so that block numbers are shuffled in short lists.
    asked = block_grams(texts).groupBy("gram").agg(F.sum("n").alias("n"), F.collect_list("block").alias("blocks"))
    asked = staged(asked, "gram-counts", "zstd")
    answers = asked.select("gram", "blocks").join(gram_chances(asked.select("gram", "n")), "gram")
    answers = answers.select(F.explode("blocks").alias("block"), "gram", "chance")

    def add(rows: pa.Table, answers: pa.Table) -> pa.Table:
        known, first = np.unique(answers["gram"].to_numpy(), return_index=True)
        index, chance = pd.Index(known), answers["chance"].to_numpy()[first].astype(np.float64)
        scores = [sum(float(chance[index.get_indexer(piece)].sum()) for piece in grams(text.as_py())) for text in rows["text"]]
        return pa.table({"row": rows["row"], "score": pa.array(scores, pa.float64())})

    blocks = texts.select("block", "row", "text").groupBy("block")
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(add, "row long, score double")


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(text.as_py().split())
                if len(found) > 300_000:
                    yield table()
                    found.clear()
        yield table()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def unigram_scores(texts: DataFrame) -> DataFrame:
    """``row, doc_id, n_tokens, n_known, train_tokens, base_score`` for every text of ``text_blocks``.

    Frequent words travel with the tasks, the others are joined.
    """
    counts = staged(word_counts(texts.where("training")), "word-counts")
    n_words, kinds = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    n_docs = texts.where("training").count()
    n_all = n_words + n_docs
    unit = math.log10(n_all + 0.5 * (kinds + (n_docs > 0) + 1))
    top = counts.where(F.col("n") * FREQUENT_SHARE >= n_words).toArrow()
    logs = np.log10(top["n"].to_numpy() + 0.5).tolist()
    shared = texts.sparkSession.sparkContext.broadcast(dict(zip(top["word"].to_pylist(), logs, strict=True)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        names = ["n_tokens", "n_frequent", "frequent_sum", "rare", "times"]
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int64())]
        for batch in batches:
            columns: list[list] = [[] for _ in names]
            for text in batch["text"]:
                words = text.as_py().split()
                met = [frequent[word] for word in words if word in frequent]
                rare = Counter(word for word in words if word not in frequent)
                values = (len(words) + 1, len(met), math.fsum(met), list(rare), list(rare.values()))
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], *map(pa.array, columns, kinds)], ["row", "doc_id", *names])

    rows = texts.select("row", "doc_id", "text").mapInArrow(
        score, "row long, doc_id long, n_tokens long, n_frequent long, frequent_sum double, rare array<binary>, times array<long>"
    )
    rows = staged(rows, "text-words", "zstd")
    rare = rows.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", F.col("r.rare").alias("word"), "r.times")
    sums = (
        rare.join(counts.where(F.col("n") * FREQUENT_SHARE < n_words), "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_rare"),
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5) * F.col("times")).alias("rare_sum"),
        )
    )
    return rows.drop("rare", "times").join(sums, "row", "left").select(
        "row", "doc_id", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(n_docs > 0)).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("frequent_sum") + F.coalesce("rare_sum", F.lit(0.0)) + math.log10(n_docs + 0.5) - F.col("n_tokens") * unit).alias("base_score"),
    )


def scored(docs: DataFrame, training: Column) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` per row of ``docs``.

    ``training`` says which rows are learnt from.  A text's tokens are its words
    and one end.  ``base_score`` is the unigram log10 probability with 0.5 added
    to every count, ``score`` that of the byte model.
    """
    texts = staged(text_blocks(docs, training), "texts", "zstd")
    return unigram_scores(texts).join(byte_scores(texts), "row").drop("row")


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document under a model that never saw a fifth of them, chosen by their ids."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    rows = scored(read(spark, base_dir, "documents"), ~held_out)
    return rows.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
