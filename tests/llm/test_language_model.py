"""The byte model against a plain reading of its definition, on small made-up texts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from iterspark.llm import language_model as lm

LEARNT = ["the cat sat on the mat", "The  cat\tate the rat", "été à la mer", "", "the cat sat on the mat", "a" * 40]
NEW = ["the rat sat", "sat rat the", "zebra é", None, "", " \n ", "the cat sat on the mat"]


def read(text: str | None) -> bytes:
    return b" ".join((text or "").encode().lower().split()) + b"\n"


def plain_score(text: bytes, learnt: list[bytes]) -> float:
    followers: defaultdict[bytes, Counter] = defaultdict(Counter)
    start = b"\n" * lm.ORDER
    for known in learnt:
        for i in range(len(known)):
            context = (start + known)[i : i + lm.ORDER]
            for cut in range(lm.ORDER + 1):
                followers[context[cut:]][known[i]] += 1
    score = 0.0
    for i, byte in enumerate(text):
        context, excluded = (start + text)[i : i + lm.ORDER], set()
        while True:
            counts = {b: n for b, n in followers.get(context, {}).items() if b not in excluded}
            if byte in counts:
                score += math.log10((counts[byte] - lm.DISCOUNT) / sum(counts.values()))
                break
            if counts:
                score += math.log10(lm.DISCOUNT * len(counts) / sum(counts.values()))
            excluded |= set(counts)
            if not context:
                score -= math.log10(256 - len(excluded))
                break
            context = context[1:]
    return score


@pytest.mark.parametrize(("block", "piece"), [(lm.BLOCK_BYTES, lm.PIECE), (20, 7)])
def test_scores_equal_the_plain_definition_whatever_the_blocks(spark, monkeypatch, block, piece):
    monkeypatch.setattr(lm, "BLOCK_BYTES", block)
    monkeypatch.setattr(lm, "PIECE", piece)
    monkeypatch.setattr(lm, "GRAMS_PER_TASK", 40)
    texts = LEARNT + NEW
    docs = spark.createDataFrame([(i, text, 1.0) for i, text in enumerate(texts)], "doc_id long, text string, score double")
    found = {r.doc_id: r.score for r in lm.scored(docs, F.col("doc_id") < len(LEARNT)).collect()}
    expected = {i: plain_score(read(text), [read(known) for known in LEARNT]) for i, text in enumerate(texts)}
    assert found == pytest.approx(expected, rel=1e-5)
    assert found[len(LEARNT)] != pytest.approx(found[len(LEARNT) + 1], rel=1e-3)  # the same words in another order


def test_chances_of_all_bytes_after_a_context_sum_to_one():
    codes, n = np.unique(np.concatenate([piece for text in LEARNT for piece in lm.grams(read(text))]), return_counts=True)
    trie = lm.ContextTrie(codes, n, *lm.summed(lm.ends_with(codes, 3), n))
    for context in (b"e cat", b"\n\n\n\n\n", b"zzzat", b"aaaaa", b"QQQQQ"):
        wanted = np.array([int.from_bytes(context + bytes([byte]), "big") for byte in range(256)])
        assert (10 ** trie.chances(wanted)).sum() == pytest.approx(1)


def test_without_training_rows_or_without_rows(spark):
    docs = spark.createDataFrame([(1, "ab", "x"), (None, None, None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.score for r in lm.scored(docs, F.lit(False)).collect()}
    assert found == pytest.approx({1: -3 * math.log10(256), None: -math.log10(256)}, rel=1e-6)
    assert lm.scored(docs.where("false"), F.lit(True)).count() == 0


def test_held_out_texts_score_better_than_single_words_do(spark, data_root):
    rows = lm.text_scores(spark, f"{data_root}/sf0.1").where("held_out")
    better, n = rows.agg(F.avg(F.col("score") - F.col("base_score")), F.count("*")).first()
    assert n > 1000 and better > 0
