"""Render logged conversations as training text, after dropping snapshots of longer ones.

Chat systems often log a conversation anew after every turn.  Rolling hashes of
turn prefixes show which conversations are the beginning of a longer one; an
anti-join keeps the maximal ones, which are then rendered.  Built-in column
functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from iterspark.llm.common import read, staged

#: How a turn is written; the markers cannot occur inside a turn, see ``rendered_turn``.
START, END = "<|im_start|>", "<|im_end|>"


def prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, length, prefix``: two 64-bit hashes over the first 1, 2, ... turns of each conversation.

    Hashes cover each turn's place, role and text and are combined by exclusive
    or, so a window keeps them rolling.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.withColumn("length", F.row_number().over(in_order))
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    placed = placed.withColumns({"h1": F.xxhash64("length", role, text), "h2": F.xxhash64(F.lit(1), text, role, "length")})
    so_far = Window.partitionBy("conv_id").orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    return placed.select(
        "conv_id", "length", F.struct(F.bit_xor("h1").over(so_far).alias("h1"), F.bit_xor("h2").over(so_far).alias("h2")).alias("prefix")
    )


def maximal(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns`` of conversations that neither begin a longer one nor repeat one with a smaller id."""
    rolling = staged(prefixes(turns), "prefixes")
    lengths = rolling.groupBy("conv_id").agg(F.max(F.struct("length", "prefix")).alias("whole"))
    whole = lengths.select("conv_id", F.col("whole.length").alias("length"), F.col("whole.prefix").alias("prefix"))
    whole = whole.groupBy("length", "prefix").agg(F.min("conv_id").alias("conv_id"))
    longest = lengths.select("conv_id", F.col("whole.length").alias("n_turns"))
    inner = rolling.join(longest, "conv_id").where("length < n_turns").select("length", "prefix").distinct()
    return whole.join(inner, ["length", "prefix"], "left_anti").select("conv_id", F.col("length").alias("n_turns"))


def rendered_turn() -> Column:
    """One turn as text; ``<|`` inside it is written ``< |`` so that no text can pose as a marker."""
    safe = lambda c, other: F.replace(F.coalesce(c, F.lit(other)), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit(START), safe("role", "unknown"), F.lit("\n"), safe("text", ""), F.lit(END + "\n"))


def formatted(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, text`` per maximal conversation of ``turns(conv_id, turn, role, text)``.

    Turns follow ``turn``, ties role and text.  A turn logged twice in the same
    words counts once; rows without a conversation id are left out.  A missing
    role reads ``unknown``, a missing text is empty.
    """
    turns = turns.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct()
    parts = turns.select("conv_id", F.struct("turn", "role", "text", rendered_turn().alias("line")).alias("part"))
    lines = F.transform(F.sort_array(F.collect_list("part")), lambda part: part["line"])
    kept = staged(maximal(turns), "conversations")
    return parts.join(kept, "conv_id").groupBy("conv_id", "n_turns").agg(F.array_join(lines, "").alias("text"))


def chat_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All maximal conversations as training text."""
    return formatted(read(spark, base_dir, "conversations"))
