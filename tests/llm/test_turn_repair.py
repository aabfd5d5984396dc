"""Conversation repair against a search through all edits.

The turns below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from iterspark.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
LEGAL = re.compile("(s?(ua)+)?")


def all_edits(turns, inserts):
    """Every audit with the repaired roles and its cost; ``turns`` are (initial, fault)."""
    for edits in itertools.product("KRD", repeat=len(turns)):
        if any(fault in ("blank", "duplicate") and e != "D" for e, (_, fault) in zip(edits, turns)):
            continue
        cost = sum({"K": 0, "R": 1, "D": 2}[e] + 5 * (e != "D" and f == "truncated") for e, (_, f) in zip(edits, turns))
        for places in itertools.combinations_with_replacement(range(len(turns) + 1), inserts):
            roles, audit = [], ""
            for i in range(len(turns) + 1):
                audit += "I" * places.count(i)
                roles += ["ua"] * places.count(i)
                if i < len(turns):
                    audit += edits[i]
                    roles += [turns[i][0]] if edits[i] == "K" else ["ua"] if edits[i] == "R" else []
            if any(LEGAL.fullmatch("".join(chosen)) for chosen in itertools.product(*roles)):
                yield cost + 5 * inserts, audit


def test_cheapest_edits_equal_a_full_search():
    rng = random.Random(2)
    marks = {("s", None): "s", ("u", None): "u", ("a", None): "a", ("x", None): "?", ("u", "blank"): "x",
             ("u", "truncated"): "U", ("a", "truncated"): "A", ("x", "truncated"): "!"}
    for _ in range(150):
        turns = rng.choices(list(marks), k=rng.randrange(6))
        want = min(found for inserts in range(3) for found in all_edits(turns, inserts))
        ways = turn_repair.lightest("".join(marks[t] for t in turns), turn_repair.START)
        assert min(ways[place] for place in turn_repair.ENDS if place in ways) == want, turns


def conversations(spark, n):
    rng = random.Random(4)
    rows = []
    for conv in range(n):
        for turn in range(rng.choice([1, 2, 5, 30])):
            role = rng.choice(["user", "assistant", "assistant", "user", "system", None, "tool"])
            rows.append((conv, rng.choice([turn, turn, turn + 1, None]), role, rng.choice(["Hi.", "so", "  \n", None, f"No {turn}!\t"]), "x"))
    return spark.createDataFrame(rows + rows[:3] + [(None, 1, "user", "Hi.", "x")], SCHEMA)


def test_blocks_do_not_change_results(spark):
    turns = conversations(spark, 25)
    whole = sorted(map(str, turn_repair.repaired(turns).collect()))
    assert len(whole) == 26
    assert sorted(map(str, turn_repair.repaired(turns, block_turns=3).collect())) == whole


def test_known_conversations(spark):
    rows = [
        (1, 0, "user", "Hello?", ""), (1, 1, "assistant", "Yes.", ""),  # sound
        (2, 0, "user", "Hello?", ""), (2, 0, "user", "Hello?", ""), (2, 4, "assistant", "Well", ""),
        (3, 0, "user", None, ""),
    ]
    found = {r.conv_id: tuple(r)[1:] for r in turn_repair.repaired(spark.createDataFrame(rows, SCHEMA)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hello?\nassistant:Yes.")),
        2: (3, 0, 1, 1, 1, 6, "DDD", digest("")),
        3: (0, 1, 0, 0, 0, 2, "D", digest("")),
    }


def test_no_turns(spark):
    assert turn_repair.repaired(spark.createDataFrame([], SCHEMA)).count() == 0
