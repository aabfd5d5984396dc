"""Word counts over text lines.

Tokens are split out inside the JVM (``split`` + ``explode``) and counted by a
hash aggregate with map-side partial counts, so the most frequent word (a
sixth of all tokens in Zipf-like text) costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iterspark.functions.text import tokens
from iterspark.operators.sketches import heavy_hitters
from iterspark.operators.topk import top_k


def token_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: ``word`` (plus the ``keep`` columns)."""
    return lines.select(*keep, F.explode(tokens(F.col("line"))).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """``word, cnt`` over all lines, repeated lines included."""
    return token_rows(lines).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_per_file(lines: DataFrame) -> DataFrame:
    """``file, word, cnt`` per file."""
    return token_rows(lines, ("file",)).groupBy("file", "word").agg(F.count(F.lit(1)).alias("cnt"))


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """``pos, word, cnt``: the k most frequent tokens, ties by code point order."""
    return top_k(word_count(lines), k, [F.desc("cnt"), F.asc("word")]).select("pos", "word", "cnt")


def approx_top_words(lines: DataFrame, share: float = 0.001, counters: int = 10_000) -> DataFrame:
    """``word, cnt``: heavy hitters in bounded memory (Misra-Gries summaries)."""
    return heavy_hitters(token_rows(lines), share, counters)
