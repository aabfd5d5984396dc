"""Corpus operators against plain Python versions of what they compute, on made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from iterspark.llm import classifier, mixing, packing, quality, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_and_ablations(spark):
    source = random.Random(1)
    texts = ["".join(source.choice(["a", "b", "é", "#", "WW", "!"]) + source.choice(" \n\t\x0b ") for _ in range(source.randrange(60))) for _ in range(150)]
    texts += [None, "", " \n", "one", "  　", " ".join(f"w{i}" for i in range(5000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = quality.ledger(docs).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r.doc_id: tuple(r[n] for n in names) for r in rows} == {i: plain_measures(text) for i, text in enumerate(texts)}
    for r in rows:
        assert bool(r.failed & 1) == (r.n_words < 10) and bool(r.failed & 2) == (100 * r.n_repeat_words > 20 * r.n_words)
    found = {r.rule: (r.failed, r.only_by_rule) for r in quality.ablations(quality.ledger(docs), "v1").collect()}
    bits = {rule: 1 << k for k, rule in enumerate(quality.RULES)}
    assert found == {rule: (sum(bool(r.failed & bit) for r in rows), sum(r.failed == bit for r in rows)) for rule, bit in bits.items()}


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    open_ = {name: (5, 2, 1)[i % 3] for i, name in enumerate(order)}
    targets, left = {}, float(sum(sizes.values()))
    while open_:
        level = left / sum(open_.values())
        above = [name for name, weight in open_.items() if level * weight > 3 * sizes[name]]
        if not above:
            return targets | {name: level * weight for name, weight in open_.items()}
        for name in above:
            targets[name] = 3.0 * sizes[name]
            left -= targets[name]
            del open_[name]
    return targets


def test_mix_meets_targets_within_three_copies_and_reruns_agree(spark):
    source = random.Random(2)
    rows = [(i, source.choice(["a", "b", "b", "b", "c", "d", "d", None]), " ".join(["w"] * source.randrange(1, 40))) for i in range(600)]
    rows += [(600, "a", None), (601, None, " "), (602, "b", "w " * 3000), (None, "c", "x y")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("row", F.struct("doc_id", "source"))
    found = mixing.mixed(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        assert 0 <= r.taken <= 3 * r.size and r.taken == r.copies * r.size
        sizes[r.row.source] += r.size
        taken[r.row.source] += r.taken
    targets = plain_targets(sizes)
    assert len(found) == len(rows) and {r.source_size for r in found} == set(sizes.values())
    for r in found:
        assert r.target == pytest.approx(targets[r.row.source])
    for name, target in targets.items():
        assert taken[name] == pytest.approx(target, rel=0.01, abs=5)
    again = mixing.mixed(docs.repartition(7)).collect()
    assert {(r.row, r.taken) for r in again} == {(r.row, r.taken) for r in found}


def test_smallest_shard_capacity():
    random_sizes = np.random.default_rng(3)
    for _ in range(60):
        sizes, shards = random_sizes.integers(0, 30, 9), int(random_sizes.integers(1, 5))
        loads = lambda ends: [int(sizes[a:b].sum()) for a, b in zip((0, *ends), (*ends, len(sizes)), strict=True)]
        least = min(max(loads(ends)) for ends in combinations(sorted([*range(len(sizes) + 1)] * shards), shards - 1))
        assert sharding.smallest_capacity(sizes, shards) == least == max(loads(sharding.cuts(sizes, shards)))


def test_packed_pieces_hold_the_tokenizer_ids_without_gaps(spark):
    source, path = random.Random(4), os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    texts = [" ".join(source.choice(["the", "Straße", "quick-brown", "123", "\n"]) for _ in range(source.randrange(120))) for _ in range(80)]
    texts += [None, "", " ", texts[0]]
    found = packing.packed(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, 64).collect()
    encode, expected = Tokenizer.from_file(path), {}
    for i, text in enumerate(texts):
        ids = [*encode.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = np.array(ids[start : start + 64], dtype="<u4")
            expected[i, piece] = (start, len(part), zlib.crc32(part.tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in found} == expected and len(found) == len(expected)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= 1.1 * sum(r.length for r in found) / 64 + 1


def test_factorisation_machine_equals_the_sum_over_all_pairs():
    machine = classifier.FactorisationMachine(20)
    machine.linear, machine.factors = np.linspace(-1, 1, 20), np.random.default_rng(5).normal(size=(20, classifier.RANK))
    index, value = np.array([1, 4, 7, 19]), np.array([0.5, -1.0, 2.0, 0.1])
    pairs = sum(machine.factors[index[i]] @ machine.factors[index[j]] * value[i] * value[j] for i, j in combinations(range(4), 2))
    assert machine.score([(index, value)])[0] == pytest.approx(1 / (1 + np.exp(-(machine.linear[index] @ value + pairs))))


def test_classifier_tells_unseen_good_texts_from_junk(spark):
    # Made-up texts: junk repeats shouted words, good ones do not.
    source, rows = random.Random(6), []
    for i in range(400):
        words = [f"w{source.randrange(300)}" for _ in range(source.randrange(20, 80))]
        rows.append((i, " ".join(words if i % 2 else [w.upper() + "!!" for w in words[:4]] * 8), "clash"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string").withColumn("n_chars", F.length("text"))
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 2).alias("label"))
    odd = spark.createDataFrame([(900, None, None, None), (901, "", None, 0)], "doc_id long, text string, label string, n_chars int")
    scores = {r.doc_id: r.score for r in classifier.scored(docs.union(odd), classifier.trained(docs, labels)).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == bool(i % 2) for i in range(300, 400)]) > 0.95
