"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters.

* Distinct nodes: HyperLogLog++ (``approx_count_distinct``), merged from
  per-partition sketches.
* Quantiles: ``percentile_approx`` (a mergeable quantile summary) with rank
  error at most ``1 / accuracy`` of the number of values.
* Heavy hitters: Misra-Gries summaries with ``k`` counters, built per
  partition over Arrow batches and merged by adding counts.  For a word with
  true count f the merged estimate plus the total decrement lies in
  ``[f, f + T / (k + 1)]``, where T is the number of tokens, and every word
  with ``f > T / (k + 1)`` survives in at least one summary.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_nodes(edges: DataFrame, rsd: float = 0.005) -> DataFrame:
    """``n``: estimated number of distinct ids among src and dst."""
    ids = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    return ids.agg(F.approx_count_distinct("id", rsd).cast("bigint").alias("n"))


def degree_quantiles(degrees: DataFrame, qs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """``q, degree``: an observed degree at each quantile (rank error <= m / accuracy)."""
    arr = F.percentile_approx("degree", list(qs), accuracy)
    picked = degrees.agg(arr.alias("vals"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return picked.select(F.explode(F.arrays_zip(qarr.alias("q"), F.col("vals").alias("degree"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.degree").cast("bigint").alias("degree")
    )


def _misra_gries(k: int):
    """Per-partition Misra-Gries over Arrow batches of a ``word`` column."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        total = 0
        decrement = 0
        for batch in batches:
            words = batch["word"]
            total += len(words)
            counts = counts.add(words.value_counts(), fill_value=0).astype("int64")
            if len(counts) > k:
                cut = int(counts.nlargest(k + 1).iloc[-1])
                decrement += cut
                counts = counts - cut
                counts = counts[counts > 0]
        out = pd.DataFrame({"word": counts.index.astype(str), "cnt": counts.values.astype("int64")})
        out["tokens"] = 0
        out["decrement"] = 0
        # One marker row (null word) per partition carries its totals.
        marker = pd.DataFrame({"word": [None], "cnt": [0], "tokens": [total], "decrement": [decrement]})
        yield pd.concat([out, marker], ignore_index=True)

    return summarise


def heavy_hitters(words: DataFrame, share: float = 0.001, k: int = 10_000) -> DataFrame:
    """``word, cnt`` for words whose upper-bound count exceeds ``share`` of all tokens.

    ``words`` has one row per token in column ``word``.  ``cnt`` is the merged
    Misra-Gries count plus the total decrement, an upper bound at most
    ``T / (k + 1)`` above the true count.
    """
    schema = "word string, cnt bigint, tokens bigint, decrement bigint"
    parts = words.select("word").mapInPandas(_misra_gries(k), schema)
    totals = parts.where(F.col("word").isNull()).agg(
        F.sum("tokens").alias("T"), F.sum("decrement").alias("D")
    )
    merged = parts.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("cnt").alias("c"))
    return (
        merged.select("*", F.lit(0).alias("_one"))
        .join(F.broadcast(totals.select("*", F.lit(0).alias("_one"))), "_one")
        .select("word", (F.col("c") + F.col("D")).cast("bigint").alias("cnt"), "T")
        .where(F.col("cnt") > F.lit(share) * F.col("T"))
        .select("word", "cnt")
    )
