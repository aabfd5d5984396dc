"""Near-duplicate groups against a comparison of all pairs, on made-up families of texts."""

from __future__ import annotations

import random

from iterspark.llm import near_duplicates


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(texts):
    """The smallest id reachable over links, by comparing every pair."""
    sets = {i: shingles(text) for i, text in texts.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    return group


def changed(rng, words, places):
    words = list(words)
    for at in rng.sample(range(len(words)), places):
        words[at] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(6)
    texts = [None, "", "  ", "one two", "One  two", "one two three"]
    for family in range(6):
        words = [f"{family}w{rng.randrange(400)}" for _ in range(rng.choice([60, 150, 300]))]
        texts += [" ".join(words)] * (family % 3)  # some families lack the text that they come from
        texts += [changed(rng, words, len(words) * rng.randrange(1, 6) // 100) for _ in range(25)]
    rng.shuffle(texts)
    rows = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, bucket string")
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(rows).collect()}
    want = all_pairs(dict(enumerate(texts)))
    assert {i: r.component_id for i, r in found.items()} == want
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(shingles(texts[i])) for i, r in found.items())


def test_members_of_a_family_meet_few_hubs(spark):
    """200 texts that resemble one text but not each other: links through it, and no comparison of all pairs."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(200)]
    texts = [changed(rng, words, 5) for _ in range(200)]
    texts.insert(70, " ".join(words))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    members = near_duplicates.signatures(rows).selectExpr("explode(buckets) as bucket", "doc_id as id", "doc_id as label")
    assert members.join(near_duplicates.hubs(members), "bucket").count() <= 2 * members.count()
    assert {r.component_id for r in near_duplicates.near_duplicates(rows).collect()} == {0}
