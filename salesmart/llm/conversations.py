"""Cheapest repair of conversations whose turns are missing, repeated, cut off or out of place.

A good conversation is an optional system turn followed by one or more pairs
of a user and an assistant turn, or nothing at all. Each turn is kept, given
to the other speaker or deleted, and empty turns may be inserted. Turns reach
a worker sorted, so the search for the cheapest edits runs along the stream:
it carries only the best way into each of four states of a conversation from
one Arrow batch to the next. Turns and two bytes a turn on how each state was
reached wait in a spool file that moves from memory to disk as it grows, so a
conversation of any length takes bounded memory.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.texts import filled

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: What a conversation may hold so far: nothing, a system turn, an open user turn, whole pairs.
EMPTY, SYSTEM, OPEN, PAIRED = range(4)
#: The only turn that may be inserted in each state, and the state it leads to.
MISSING = {EMPTY: ("user", OPEN), SYSTEM: ("user", OPEN), OPEN: ("assistant", PAIRED), PAIRED: ("user", OPEN)}
#: Insertions that complete a conversation.
TO_END = {EMPTY: 0, PAIRED: 0, OPEN: 1, SYSTEM: 2}
#: No state is worth more than this over another: two turns inserted, or one inserted and a system turn deleted.
LEAD = 5
#: Bytes of a waiting conversation that stay in memory.
SPOOL = 32 << 20
#: Turns in one step of the way back, and in one batch of results.
STEP = 10_000

BLANKS = " \t\n\x0b\x0c\r"
FAULTS = ("blank", "duplicate", "truncated")
EDITS = "turn long, fault string, edit string, from_role string, role string, text string"


def _after(state: int, inserts: int) -> int:
    for _ in range(inserts):
        state = MISSING[state][1]
    return state


def _edits(state: int, initial: str, fault: str | None) -> Iterator[tuple[str, int, int]]:
    """Ways to treat a turn in a state: edit, cost and the state after it."""
    yield DELETE, DELETE_COST, state
    if fault in ("blank", "duplicate"):
        return
    more = TRUNCATED_COST if fault == "truncated" else 0
    role, then = MISSING[state]
    yield REROLE, REROLE_COST + more, then
    if initial == role[0]:
        yield KEEP, more, then
    if initial == "s" and state == EMPTY:
        yield KEEP, more, SYSTEM


class Search:
    """The cheapest edits along a stream of turns; of equally cheap ones those whose initials sort first.

    A situation holds, for each reachable state, the cost above the cheapest
    one and the rank of its edits among those of the others. Edits that end
    with the same turn are never beginnings of one another, so their order is
    final. Costs stay within ``LEAD``, so there are few situations, and each
    step between them is worked out once.
    """

    START = ((EMPTY, 0, 0),)

    def __init__(self):
        self.steps: list[tuple[tuple, int, dict[int, tuple[int, int, str]]]] = []
        self.known: dict[tuple, int] = {}

    def step(self, situation: tuple, initial: str, fault: str | None) -> int:
        """Number of the step that a turn makes: next situation, added cost, and for each state how it was reached."""
        key = situation, initial, fault
        if key in self.known:
            return self.known[key]
        best: dict[int, tuple] = {}
        for state, cost, rank in situation:
            for inserts in range(3):
                for edit, price, then in _edits(_after(state, inserts), initial, fault):
                    way = cost + inserts * INSERT_COST + price, rank, INSERT * inserts + edit, state, inserts
                    best[then] = min(way, best.get(then, way))
        least = min(way[0] for way in best.values())
        best = {state: way for state, way in best.items() if way[0] <= least + LEAD}
        order = sorted((way[1], way[2]) for way in best.values())
        after = tuple((state, way[0] - least, order.index(way[1:3])) for state, way in sorted(best.items()))
        self.steps.append((after, least, {state: (way[3], way[4], way[2][-1]) for state, way in best.items()}))
        self.known[key] = len(self.steps) - 1
        return self.known[key]

    @staticmethod
    def end(situation: tuple) -> int:
        """The state from which a conversation ends best."""
        return min((cost + TO_END[state] * INSERT_COST, rank, state) for state, cost, rank in situation)[2]


class _Waiting:
    """The turns of the current conversation and the steps they made."""

    def __init__(self, search: Search):
        self.search = search
        self.turns = tempfile.SpooledTemporaryFile(max_size=SPOOL)
        self.ways = tempfile.SpooledTemporaryFile(max_size=SPOOL)
        self.clear()

    def clear(self) -> None:
        for file in (self.turns, self.ways):
            file.seek(0)
            file.truncate()
        self.recent: list[int] = []
        self.count, self.situation = 0, Search.START

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        number = self.search.step(self.situation, role[:1], fault)
        self.situation = self.search.steps[number][0]
        pickle.dump((turn, role, None if fault in ("blank", "duplicate") else text, fault), self.turns)
        self.recent.append(number)
        self.count += 1
        if len(self.recent) == STEP:
            self._store()

    def _store(self) -> None:
        self.ways.write(np.array(self.recent, "<u2").tobytes())
        self.recent = []

    def repaired(self) -> Iterator[tuple]:
        """The edits in order: those of every turn, and insertions."""
        self._store()
        state = last = Search.end(self.situation)
        # Back along the steps, replacing each by the state before its turn, the insertions and the edit.
        for start in reversed(range(0, self.count, STEP)):
            self.ways.seek(2 * start)
            numbers = np.frombuffer(self.ways.read(2 * STEP), "<u2").tolist()
            for i in reversed(range(len(numbers))):
                state, inserts, edit = self.search.steps[numbers[i]][2][state]
                numbers[i] = state << 8 | inserts << 4 | (DELETE + KEEP + REROLE).index(edit)
            self.ways.seek(2 * start)
            self.ways.write(np.array(numbers, "<u2").tobytes())
        self.ways.seek(0)
        self.turns.seek(0)
        for _ in range(0, self.count, STEP):
            for way in np.frombuffer(self.ways.read(2 * STEP), "<u2").tolist():
                state, inserts, edit = way >> 8, way >> 4 & 15, (DELETE + KEEP + REROLE)[way & 15]
                yield from self._inserted(state, inserts)
                turn, role, text, fault = pickle.load(self.turns)
                if edit == DELETE:
                    yield turn, fault, edit, role, None, None
                else:
                    yield turn, fault, edit, role, MISSING[_after(state, inserts)][0] if edit == REROLE else role, text
        yield from self._inserted(last, TO_END[last])

    @staticmethod
    def _inserted(state: int, inserts: int) -> Iterator[tuple]:
        for i in range(inserts):
            yield None, None, INSERT, None, MISSING[_after(state, i)][0], ""


def find_fault(text: Column, seen: Column) -> Column:
    """A turn's first fault, or null: ``blank``, ``duplicate`` (``seen`` earlier) or ``truncated`` (no closing mark)."""
    told = F.rtrim(text, F.lit(BLANKS))
    return (
        F.when(told == "", "blank").when(seen, "duplicate").when(~F.right(told, F.lit(1)).isin(".", "!", "?"), "truncated")
    )


def repair(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every conversation's edits in order, one row each, conversation after conversation within a partition.

    Output: the conversation's id, ``turn`` (null for inserted turns),
    ``fault``, ``edit`` (K kept, R given to another speaker, D deleted, I
    inserted), ``from_role``, and the repaired ``role`` and ``text`` (null if
    deleted). Turns are read by number, nulls first, then by role and text.
    Speakers are told apart by the first letter of their role; a null role or
    text counts as empty. Other columns are ignored. Rows without a
    conversation id form one conversation.

    A turn repeated within its conversation is found by a sort in the same
    partition, which needs no second shuffle.
    """
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"), filled(role).alias("role"), filled(text).alias("text"))
    in_order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.repartition("conv_id").withColumn("seen", F.row_number().over(copies) > 1)
    rows = rows.withColumn("fault", find_fault(F.col("text"), F.col("seen"))).drop("seen")
    id_type = rows.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, current, schema, out = _Waiting(Search()), None, None, []

        def flush() -> Iterator[pa.RecordBatch]:
            for edit in waiting.repaired():
                out.append((current[0], *edit))
                if len(out) == STEP:
                    yield as_batch()
            waiting.clear()

        def as_batch() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)
            out.clear()
            return batch

        for batch in batches:
            names = ["turn", "fault", "edit", "from_role", "role", "text"]
            schema = schema or pa.schema([("conv_id", batch.schema.field("conv_id").type), ("turn", pa.int64()), *((n, pa.string()) for n in names[1:])])
            for key, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is not None and current != (key,):
                    yield from flush()
                current = (key,)
                waiting.add(*row)
        if current is not None:
            yield from flush()
        if out:
            yield as_batch()

    return rows.sortWithinPartitions("conv_id", *in_order).mapInArrow(run, f"conv_id {id_type}, {EDITS}")


#: What a conversation's edits come to.
SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class _Tally:
    """Counts and digest of one conversation, edit by edit."""

    def __init__(self):
        self.faults = dict.fromkeys(FAULTS, 0)
        self.first = self.last = self.speaker = None
        self.numbers = self.illegal = self.cost = 0
        self.audit, self.lines = bytearray(), hashlib.sha256()
        self.written = False

    def add(self, turn: int | None, fault: str | None, edit: str, from_role: str | None, role: str | None, text: str | None) -> None:
        self.audit += edit.encode()
        self.cost += {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[edit]
        if fault is not None:
            self.faults[fault] += 1
            self.cost += TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0
        if turn is not None and turn != self.last:
            self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
        if edit != INSERT:
            if self.speaker is not None and self.speaker + from_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.speaker = from_role[:1]
        if edit != DELETE:
            self.lines.update(f"\n{role}:{text}"[not self.written :].encode())
            self.written = True

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.lines.hexdigest()


def summarise(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair``, whose order within partitions must be unchanged.

    ``gaps`` counts missing turn numbers, ``illegal`` adjacent turns whose
    speakers do not alternate, ``cost`` the edits and what stays truncated.
    ``audit`` holds the edits' letters, ``repaired_sha256`` is a digest of the
    repaired ``role:text`` lines.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, tally, schema = None, _Tally(), None
        for batch in batches:
            out = []
            schema = schema or batch.schema.field("conv_id").type
            for key, *edit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is not None and current != (key,):
                    out.append((*current, *tally.row()))
                    tally = _Tally()
                current = (key,)
                tally.add(*edit)
            if out:
                yield _summaries(out, schema)
        if current is not None:
            yield _summaries([(*current, *tally.row())], schema)

    return edits.mapInArrow(run, f"conv_id {edits.schema['conv_id'].dataType.simpleString()}, {SUMMARY}")


def _summaries(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    names = ["conv_id", "gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256"]
    types = [id_type, *[pa.int64()] * 6, pa.string(), pa.string()]
    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names)
