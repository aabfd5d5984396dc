"""Licence notices in small made-up texts."""

from __future__ import annotations

import itertools
import random

import pytest

from iterspark.llm import licenses
from iterspark.llm.license_templates import PHRASES

FULL = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including"""


def scan(spark, texts, **templates):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as labels", "2 as n_words")
    return {r.doc_id: r for r in licenses.scanned(docs, **templates).collect()}


def test_phrases_match_a_plain_search(spark):
    rng = random.Random(1)
    pool = sorted({w for phrase in PHRASES for w in phrase.split()}) + ["é", "x9"]
    texts = [rng.choice([" ", "-", "\n"]).join(rng.choices(pool, k=rng.randrange(60))).upper() for _ in range(80)]
    found = scan(spark, texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in licenses.words(text)]
        places = [
            (at, label) for phrase, label in PHRASES.items() for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        starts = [at for at, _ in places]
        r = found[i]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


def test_mandatory_words_must_all_stand(spark):
    found = scan(spark, [FULL, FULL.replace("free of charge", "for free"), FULL.replace('(the "Software")', ""), None, "", "a " * 50_000 + FULL])
    assert [found[i].labels for i in range(6)] == ["mit", "", "mit", "", "", "mit"]
    assert [found[i].score for i in range(6)] == [1, 0, 1, 0, 0, 1]
    assert found[3].n_words == 0 and found[3].first_word is None


def test_regions_accept_what_the_markup_says(spark):
    template = "a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> <<var;words=1-2>> d"
    texts = [" ".join(t) for n in range(1, 7) for t in itertools.product("abcd", repeat=n) if t[0] == "a" and t[-1] == "d"]
    found = scan(spark, texts, phrases={}, notices=[("x", template)])

    def whole(words):
        if words[0] != "a":
            return False
        return any(
            words[1 : 1 + len(given)] == given and words[1 + len(given) + any_words :][:1] == ["d"]
            for given in ([], ["b"], ["b", "c"]) for any_words in (1, 2)
        )

    for i, text in enumerate(texts):
        words = text.split()
        assert (found[i].labels == "x") == any(whole(words[at:]) for at in range(len(words))), text


def test_templates_without_mandatory_words_are_refused():
    for template in ("<<beginOptional>>a<<endOptional>>", "<<var;words=1-2>>", "a <<beginOptional>>b", "a <<other>>"):
        with pytest.raises(ValueError):
            licenses.Automaton().add(template, 0)


def test_no_documents(spark):
    assert scan(spark, []) == {}
