"""The corpus pipeline, stage by stage, on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from iterspark.llm.common import staged


def test_every_stage_takes_effect_and_keeps_clean_documents(spark):
    source = random.Random(9)
    text = lambda n: [f"w{source.randrange(9000)}" for _ in range(n)]
    clean = {i: text(120) for i in range(12)}
    texts = clean | {20: clean[0], 21: ["too", "short"], 22: clean[1][:60] + text(70), 23: None}
    rows = [(i, " ".join(words) if words else words, "en", "ab"[i % 2], 0, "x", i) for i, words in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, spans string, span_doc long")
    after = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = staged(stage(spark, docs, ""), name)
        assert found.columns == docs.columns
        docs, after[name] = found, {r.doc_id: r.text for r in found.collect()}
    assert after["quality_rules"].keys() == clean.keys() | {20, 22}
    assert after["near_duplicates"].keys() == clean.keys() | {22}
    assert after["repeated_passages"] == {i: " ".join(words) for i, words in clean.items()} | {22: " ".join(texts[22][60:])}
    assert after["source_mix"].items() <= after["repeated_passages"].items()
    name, last = corpus_pipeline.STAGES[-1]
    packed = last(spark, docs, "").collect()
    assert {r.doc_id for r in packed} == after["source_mix"].keys() and len(packed) == docs.count()
