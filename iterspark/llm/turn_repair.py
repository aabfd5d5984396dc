"""Mend conversations whose turns are missing, repeated, cut short or out of order.

A well-formed conversation is empty, or an optional system turn followed by user
and assistant turns in alternation that end with the assistant.  Each turn can be
kept, given another role, or deleted, and empty turns can be inserted, each at a
cost.  The cheapest edits are the lightest derivation of a weighted deduction
system: an item says that the first turns of a run have been edited so that the
conversation stands at some place in its pattern, and each edit derives a further
item.  Every edit adds to the cost and appends its initial to the audit string,
so a derivation never weighs less than what it is built from; items popped from an
agenda in order of (cost, audit) are final at once (Knuth's generalisation of
Dijkstra's algorithm).

Long conversations are cut into blocks of turns.  Blocks are solved on their own,
for every place at which they may begin, and joined afterwards.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from iterspark.llm.common import staged

#: Turns solved together.
BLOCK = 500
DELETE, INSERT, REROLE, CUT_SHORT = 2, 5, 1, 5
#: Places in the pattern, and where a turn with each role initial leads from there.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ENDS = (START, ASSISTANT)
#: The turn that can be inserted, or made by another role, at each place.
FILLER = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ROLES = {"u": "user", "a": "assistant"}

Way = tuple[int, str]


@lru_cache(maxsize=100_000)
def lightest(marks: str, start: int) -> dict[int, Way]:
    """Cheapest ``(cost, audit)`` that edits the marked turns from ``start`` to each place in the pattern.

    A mark is a role's initial, ``?`` for other roles, upper case (``!``) when the turn
    is cut short, and ``x`` when it must go.
    """
    final: dict[tuple[int, int], Way] = {}
    agenda = [(0, "", 0, start)]
    while agenda:
        cost, audit, done, place = heapq.heappop(agenda)
        if (done, place) in final:
            continue
        final[done, place] = cost, audit
        filled = NEXT[place][FILLER[place]]
        heapq.heappush(agenda, (cost + INSERT, audit + "I", done, filled))
        if done == len(marks):
            continue
        mark = marks[done]
        heapq.heappush(agenda, (cost + DELETE, audit + "D", done + 1, place))
        if mark == "x":
            continue
        cut_short = CUT_SHORT if mark.isupper() or mark == "!" else 0
        heapq.heappush(agenda, (cost + REROLE + cut_short, audit + "R", done + 1, filled))
        if mark.lower() in NEXT[place]:
            heapq.heappush(agenda, (cost + cut_short, audit + "K", done + 1, NEXT[place][mark.lower()]))
    return {place: way for (done, place), way in final.items() if done == len(marks)}


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ways through each block of turns; the first block of a conversation begins at the start only."""
    for batch in batches:
        ways = [
            [
                {"begin": begin, "end": end, "cost": cost, "audit": audit}
                for begin in (range(4) if block else [START])
                for end, (cost, audit) in lightest(marks, begin).items()
            ]
            for block, marks in zip(batch["block"].to_pylist(), batch["marks"].to_pylist())
        ]
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["block"], pa.array(ways, SPAN_TYPE)], ["conv_id", "block", "ways"]
        )


SPAN_TYPE = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
SPAN_SCHEMA = "block long, ways array<struct<begin:int,end:int,cost:long,audit:string>>"


def _cheapest(blocks: Iterator[tuple]) -> tuple[int, str]:
    """Cost and audit of a whole conversation from the ways through its blocks, in order."""
    so_far: dict[int, Way] = {START: (0, "")}
    for _, ways in blocks:
        longer: dict[int, Way] = {}
        for way in ways:
            if way["begin"] in so_far:
                cost, audit = so_far[way["begin"]]
                joined = (cost + way["cost"], audit + way["audit"])
                longer[way["end"]] = min(longer.get(way["end"], joined), joined)
        so_far = longer
    return min(so_far[place] for place in ENDS if place in so_far)


def repaired_turns(roles_and_texts: Iterator[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """``(role, text)`` of the conversation after the edits that ``audit`` names."""
    place = START
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(roles_and_texts)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES[FILLER[place]]
        place = NEXT[place][role[0]]
        yield role, text


def _digest(rows: Iterator[tuple]) -> tuple[str]:
    """SHA-256 of a repaired conversation; its audit comes first, then its turns, read one at a time."""
    _, _, audit = next(rows)
    digest, between = hashlib.sha256(), b""
    for role, text in repaired_turns(((role, text) for _, role, text in rows), audit):
        digest.update(between + f"{role}:{text}".encode())
        between = b"\n"
    return (digest.hexdigest(),)


def _per_conversation(rows: DataFrame, order: str, solve: Callable[[Iterator[tuple]], tuple], columns: str) -> DataFrame:
    """``conv_id`` and the ``columns`` that ``solve`` finds from a conversation's other columns, sorted by ``order``.

    ``solve`` gets an iterator, so that no conversation is held whole.
    """

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        key = first.schema.field("conv_id").type
        lines = (line for batch in chain([first], batches) for line in zip(*(c.to_pylist() for c in batch.columns)))
        found = (
            (conv_id, *solve(line[1:] for line in own)) for conv_id, own in groupby(lines, key=lambda line: line[0])
        )
        while some := list(islice(found, 1000)):
            keys, *others = zip(*some)
            yield pa.RecordBatch.from_arrays([pa.array(keys, key), *map(pa.array, others)], names)

    schema = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {columns}"
    names = [field.split()[0] for field in schema.split(", ")]
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", order).mapInArrow(solved, schema)


def faults(turns: DataFrame) -> DataFrame:
    """Every turn with its ``position`` from 0 in its conversation and its first ``fault``.

    ``blank`` has no character but white space, ``duplicate`` repeats the role and
    text of an earlier turn, ``truncated`` does not end in ``.``, ``!`` or ``?``.
    """
    one_space = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    turns = turns.select("conv_id", "turn", one_space("role"), one_space("text")).repartition("conv_id")
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    placed = turns.withColumn("position", F.row_number().over(in_order).cast("long") - 1)
    placed = placed.withColumn("copy", F.row_number().over(alike))
    last = F.right(F.rtrim(F.translate("text", "\t\n\x0b\f\r", "     ")), F.lit(1))
    fault = (
        F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    )
    return placed.withColumn("fault", fault).drop("copy")


def _mark() -> Column:
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("?")
    return (
        F.when(F.col("fault").isin("blank", "duplicate"), "x")
        .when(F.col("fault") == "truncated", F.when(known == "?", "!").otherwise(F.upper(known)))
        .otherwise(known)
    )


def repaired(turns: DataFrame, block_turns: int = BLOCK) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)`` with its faults and cheapest repair.

    Columns: ``conv_id``; ``gaps``, turn numbers missing between the least and the
    greatest; ``blank``, ``duplicate`` and ``truncated`` turns, each counted by its first
    fault; ``illegal``, neighbouring turns whose roles must not follow each other;
    ``cost`` and ``audit`` of the cheapest edits (K keep, R other role, D delete, I
    insert; equal costs: the least string); ``repaired_sha256`` of the repaired
    ``role:text`` lines.

    A missing role or text counts as one space, so such turns are blank or get a role.
    Turns follow ``turn`` (missing first), ties role and text.  Rows without a
    conversation id are one conversation.  Other columns are ignored; an empty table
    gives an empty result.  Up to ``block_turns`` turns are solved together, which does
    not change results.  Texts are only ever held one batch at a time; hashing
    reads a conversation's text in order, so one task does that for each conversation.
    """
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    marked = staged(faults(turns).withColumn("mark", _mark()), "marked-turns")

    initial = F.left("role", F.lit(1))
    before = F.lag(initial).over(Window.partitionBy("conv_id").orderBy("position"))
    pair = F.concat(before, initial)
    count = lambda condition: F.count(F.when(condition, 1))
    found = marked.withColumn("follows", pair.isin("su", "ua", "au") | before.isNull()).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[count(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        count(~F.col("follows")).alias("illegal"),
    )

    block = F.floor(F.col("position") / block_turns).alias("block")
    runs = marked.groupBy("conv_id", block).agg(F.sort_array(F.collect_list(F.struct("position", "mark"))).alias("turns"))
    runs = runs.select("conv_id", "block", F.array_join("turns.mark", "").alias("marks"))
    spans = runs.mapInArrow(_spans, f"conv_id {conv_type}, {SPAN_SCHEMA}")
    audits = staged(_per_conversation(spans, "block", _cheapest, "cost long, audit string"), "repair-audits")

    texts = marked.select("conv_id", "position", "role", "text")
    first = audits.selectExpr("conv_id", "-1L as position", "'' as role", "audit as text")
    digests = _per_conversation(first.union(texts), "position", _digest, "repaired_sha256 string")
    same = lambda a, b: F.col(f"{a}.conv_id").eqNullSafe(F.col(f"{b}.conv_id"))
    return (
        found.alias("f").join(audits.alias("a"), same("f", "a")).join(digests.alias("d"), same("f", "d"))
        .select("f.*", "a.cost", "a.audit", "d.repaired_sha256")
    )
