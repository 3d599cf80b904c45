"""The repair of conversations against a search over all edits. All turns are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from salesmart.llm import conversations

GOOD = re.compile(r"(s?(ua)+)?")
BLANK = " \t\n\x0b\x0c\r"


def plain_faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        told = text.rstrip(BLANK)
        fault = "blank" if not told else "duplicate" if (role, text) in seen else None if told[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append(fault)
    return found


def plain_repair(turns):
    """Cheapest edits by trying all of them, with at most three insertions in a row."""
    faults = plain_faults(turns)
    ways = {("", "", ()): 0}  # audit, initials, lines

    def insert(ways):
        for _ in range(3):
            for (audit, roles, lines), cost in list(ways.items()):
                for role in ("user", "assistant"):
                    new = audit + "I", roles + role[0], (*lines, f"{role}:")
                    if GOOD.fullmatch(new[1]) or GOOD.fullmatch(new[1] + "a") or GOOD.fullmatch(new[1] + "ua"):
                        ways[new] = min(cost + 2, ways.get(new, 99))
        return ways

    for (_, role, text), fault in zip(turns, faults, strict=True):
        after = {}
        for (audit, roles, lines), cost in insert(ways).items():
            options = [("D", 3, "", ())]
            if fault in (None, "truncated"):
                more = fault == "truncated"
                options += [("K", more, role[:1], (f"{role}:{text}",))]
                options += [("R", 2 + more, r[0], (f"{r}:{text}",)) for r in ("user", "assistant")]
            for edit, price, initial, line in options:
                new = audit + edit, roles + initial, lines + line
                if edit != "K" or initial:
                    if any(GOOD.fullmatch(new[1] + end) for end in ("", "a", "ua")):
                        after[new] = min(cost + price, after.get(new, 99))
        least = min(after.values())
        ways = {k: v for k, v in after.items() if v <= least + 6}
    ended = [(cost, audit, lines) for (audit, roles, lines), cost in insert(ways).items() if GOOD.fullmatch(roles)]
    cost, audit, lines = min(ended)
    return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def some_turns(rng, size):
    roles = ["user", "assistant"] * 3 + ["system", "tool", "", "User"]
    texts = ["Hello.", "Why?", "Cut off", " \n", "", "Né!", "Done.\t", "a", "b.", "c.", "d!"]
    return sorted((n // rng.choice([1, 1, 2]), rng.choice(roles), rng.choice(texts)) for n in range(size))


def summaries(df):
    return {r.conv_id: r for r in conversations.summarise(conversations.repair(df)).collect()}


def test_equals_search_over_all_edits(spark):
    rng = random.Random(3)
    talks = {i: some_turns(rng, 1 + i % 6) for i in range(240)}
    rows = [(i, *turn) for i, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    got = summaries(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert got.keys() == talks.keys()
    for i, turns in talks.items():
        faults, numbers = plain_faults(turns), {n for n, _, _ in turns}
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:], strict=False)]
        row = got[i]
        assert (row.cost, row.audit, row.repaired_sha256) == plain_repair(turns), turns
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, conversations.FAULTS))
        assert row.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert row.gaps == max(numbers) - min(numbers) + 1 - len(numbers)


def test_long_conversations_leave_memory(spark, monkeypatch):
    monkeypatch.setattr(conversations, "SPOOL", 500)
    monkeypatch.setattr(conversations, "STEP", 7)
    waiting = conversations._Waiting(conversations.Search())
    for n in range(100):
        waiting.add(n, ("user", "assistant")[n % 2], f"{n}.", None)
    assert waiting.turns._rolled
    assert [e[5] for e in waiting.repaired()] == [f"{n}." for n in range(100)]
    talk = [(1, n, ("user", "assistant")[n % 2] if n % 50 else "system", f"{n}.") for n in range(30_000)]
    row = summaries(spark.createDataFrame(talk, "conv_id long, turn long, role string, text string"))[1]
    # The first system turn stays and a user turn is inserted behind it; each later one becomes a user turn.
    assert row.cost == 2 + 2 * 599
    assert row.audit.count("R") == 599 and len(row.audit) == 30_001


def test_there_are_few_situations():
    search, todo = conversations.Search(), [conversations.Search.START]
    done = set(todo)
    while todo:
        situation = todo.pop()
        for initial in ("s", "u", "a", ""):
            for fault in (None, *conversations.FAULTS):
                after = search.steps[search.step(situation, initial, fault)][0]
                if after not in done:
                    done.add(after)
                    todo.append(after)
    assert len(search.steps) < 2**16


def test_nulls_other_columns_and_empty_tables(spark):
    schema = "conv_id string, turn long, role string, text string, edit int, fault string"
    rows = [(None, None, None, None, 1, "x"), ("a", None, "user", "Hi.", 2, None), ("a", 4, "assistant", "Yes.", 3, None), ("a", 7, "user", None, 3, None)]
    got = summaries(spark.createDataFrame(rows, schema))
    assert got[None].audit == "D" and got[None].gaps == 0
    assert (got["a"].audit, got["a"].gaps, got["a"].blank) == ("KKD", 2, 1)
    assert summaries(spark.createDataFrame([], schema)) == {}


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_texts_stay_whole(spark, size):
    text = "é" * size + "."
    edits = conversations.repair(spark.createDataFrame([(1, 1, "user", text)], "conv_id long, turn long, role string, text string"))
    assert [(r.edit, r.role, r.text) for r in edits.select("edit", F.col("role"), "text").collect()] == [("K", "user", text), ("I", "assistant", "")]
