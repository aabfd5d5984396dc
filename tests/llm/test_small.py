"""Corpus operators on small made-up rows, odd ones included."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from iterspark.llm import conversations, language_model, mixing, near_duplicates, packing, quality, sharding

DOCS = "doc_id long, text string, source string"


def rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    return spark.createDataFrame(
        [(1, text, "a"), (2, text, "a"), (3, text + " more", "b"), (4, None, None), (5, "", "b"), (None, "x y", "a")], DOCS
    )


def test_near_duplicates_join_copies_and_leave_empty_texts(spark):
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(rows(spark)).collect() if r.doc_id}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5}


def test_near_duplicates_in_a_bucket_of_unlike_documents_are_linked(spark):
    texts = [" ".join(f"{i}w{k}" for k in range(30)) for i in range(60)]
    texts[42] = texts[41] + " more"
    docs = spark.createDataFrame([(i, text, "s") for i, text in enumerate(texts)], DOCS)
    members = docs.select(F.lit(0).cast("long").alias("bucket"), F.col("doc_id").alias("id"))
    signed = near_duplicates.signatures(docs)
    assert {tuple(r) for r in near_duplicates.similar_sets(members, signed, docs).collect()} == {(41, 41), (42, 41)}


def test_repeated_words_count_covered_places(spark):
    docs = spark.createDataFrame([(1, "a b c d e f a b c d e", "s"), (2, None, "s")], DOCS)
    found = {r.doc_id: (r.n_words, r.n_repeat_words) for r in quality.ledger(docs).collect()}
    assert found == {1: (11, 10), 2: (0, 0)}


def test_packing_plan_holds_every_piece_once():
    counts = np.random.default_rng(0).integers(0, 5, 2049)
    counts[0] = 0
    held = np.zeros(2049, dtype=int)
    for run in packing.fill(counts, 2048):
        assert sum(run.lengths) + run.free == 2048 and run.free >= 0
        for length in run.lengths:
            held[length] += run.copies
    assert (held == counts).all()


def test_shards_keep_equal_texts_together(spark):
    found = sharding.sharded(rows(spark), 3)
    assert found.count() == 6
    assert found.groupBy("text_crc32").agg(F.countDistinct("shard").alias("n")).where("n > 1").isEmpty()


def test_snapshot_of_a_longer_conversation_goes(spark):
    # Made-up turns.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (3, 0, None, None)]
    found = conversations.formatted(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id for r in found.collect()} == {2, 3}


def test_mix_of_an_empty_table_is_empty(spark):
    docs = rows(spark).where("false").withColumn("row", F.col("doc_id"))
    assert mixing.mixed(docs).count() == 0


def test_language_model_counts_known_words_and_scores_every_text(spark):
    docs = spark.createDataFrame([(1, "A b b", "s"), (2, "b new", "s"), (3, None, "s")], DOCS)
    found = {r.doc_id: r for r in language_model.scored(docs, F.col("doc_id") == 1).collect()}
    # Training tokens: a, b, b and one end; three kinds.
    assert {i: (r.n_tokens, r.n_known, r.train_tokens) for i, r in found.items()} == {1: (4, 4, 4), 2: (3, 2, 4), 3: (1, 1, 4)}
    base = math.log10(2.5) + math.log10(0.5) + math.log10(1.5) - 3 * math.log10(4 + 0.5 * 4)
    assert abs(found[2].base_score - base) < 1e-9
    assert all(math.isfinite(r.score) and r.score < 0 for r in found.values())
