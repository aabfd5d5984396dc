"""Quality rules as a ledger: every rule is evaluated once per document, its failure kept as a bit.

``ledger`` measures the texts and stores one bit per failed rule.  Policies are
versioned sets of rules; applying one, or asking what a rule costs
(``ablations``), is bit arithmetic on the stored ledger and reads no text again.
Built-in column functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from iterspark.llm.common import SPACES, let, read, words

#: Words of a window that counts as repeated when it occurs twice in one text.
WINDOW = 5

#: Rule name -> failure as an SQL condition over the measurements; a rule's bit is its place here,
#: so new rules go to the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "exclamations": "5 * n_exclamations > n_words",
    "capitals": "2 * n_capitals > word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}

#: Policy version -> the rules that reject a document under it.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def mask_of(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def _removed(text: Column, characters: str) -> Column:
    """How many of ``characters`` the text holds."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _repeat_words(tokens: Column) -> Column:
    """Words covered by windows of WINDOW words that occur at least twice in the array.

    Windows are compared by 64-bit hashes.  Only texts with a repeated window
    pay for the sort that finds the places.
    """

    def windows(hashes: Column) -> Column:
        parts = lambda i: [F.get(hashes, i + k) for k in range(1, WINDOW)]
        every = F.transform(hashes, lambda h, i: F.xxhash64(h, *parts(i)))
        return F.slice(every, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))

    def covered(places: Column) -> Column:
        gap = lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)))
        return F.aggregate(F.transform(places, gap), F.lit(0), lambda total, n: total + n)

    def repeated(ordered: Column) -> Column:
        same = lambda s, i: (F.get(ordered, i - 1)["h"] == s["h"]) | (F.get(ordered, i + 1)["h"] == s["h"])
        found = F.filter(ordered, lambda s, i: F.coalesce(same(s, i), F.lit(False)))
        return let(F.sort_array(F.transform(found, lambda s: s["i"])), covered)

    def count(hashed: Column) -> Column:
        pairs = F.transform(hashed, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashed)) == F.size(hashed), F.lit(0)).otherwise(
            let(F.sort_array(pairs), repeated)
        )

    return let(let(F.transform(tokens, lambda w: F.xxhash64(w)), windows), count).cast("long")


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, measurements, and ``failed``, a bit per failed rule.

    A null text measures as an empty one and fails ``few_words``.  Repeated rows
    are measured each; columns other than ``doc_id`` and ``text`` are not read.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: F.translate(line, SPACES, "") != "")
    measured = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumns({"_words": words(F.col("text")), "_lines": lines})
        .select(
            "doc_id",
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
            _removed(F.col("text"), "#*$%&|<>").alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            _repeat_words(F.col("_words")).alias("n_repeat_words"),
            F.size("_lines").cast("long").alias("n_lines"),
            _removed(F.col("text"), "!").alias("n_exclamations"),
            _removed(F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
        )
    )
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def rejected(policy: str) -> Column:
    """Whether the ledger row fails a rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(mask_of(POLICIES[policy])).cast("long")) != 0


def ablations(ledger_rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only this rule rejects.

    ``only_by_rule`` is what the policy would keep more without the rule.  The
    ledger is first counted by its bits, of which there are at most 2^rules kinds.
    """
    mask = mask_of(POLICIES[policy])
    kinds = ledger_rows.groupBy("failed").agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask_of((r,))).cast("long").alias("bit")) for r in POLICIES[policy]]))
    within = F.col("failed").bitwiseAND(F.lit(mask).cast("long"))
    return (
        kinds.select("n", within.alias("failed"), rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_by_rule"),
        )
    )


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements and verdict of every document under the current policy."""
    rows = ledger(read(spark, base_dir, "documents"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        rejected("base").alias("base_failed"),
        (~rejected("v1")).alias("kept"),
        "failed",
    )


def keep_good(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of ``docs`` that pass the policy, all columns kept.

    The ledger is computed on the row itself, so repeated or null ids do no harm.
    """
    columns = docs.columns
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc_id"), "text")
    return ledger(whole).where(~rejected(policy)).select("doc_id.*")
