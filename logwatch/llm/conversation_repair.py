"""Repair the structure of conversations at least cost.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn, or nothing at all.  Turns can be kept, given the role of user
or assistant, deleted, and empty ones inserted, each at a price; turns without
text and repetitions must go.

The cheapest repair is a lightest derivation.  An item says: from this row on,
in this state of the grammar, the rest can be repaired at a cost and with a
list of edits (the audit).  Each edit is a deduction that puts one letter in
front of an item's audit.  Items wait in an agenda and are settled in order of
cost, rows and audit; deductions only ever lead upwards in that order, so the
first time an item is taken from the agenda it is final, and the search ends
when the item for the whole conversation is.

Rows are brought together twice: first only what a repair depends on, then, in
the same sorted partition, their texts.  So a task never holds the texts of a
conversation, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwatch.llm.arrow import SLICE_ROWS

BLANKS = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
# What it adds to leave a truncated turn in.
TRUNCATED_COST = 3

# States of the grammar: at the start, after the system turn, after a user turn, after a pair.
START, SYSTEM, USER, PAIR = range(4)
FINAL = (START, PAIR)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (PAIR, "u"): USER, (USER, "a"): PAIR}
# The role that an inserted or renamed turn gets in each state.
WANTED = {START: "user", SYSTEM: "user", PAIR: "user", USER: "assistant"}

EDITS = ("conv_id long, turn long, fault string, edit string, cost long, old_role string, role string, text string")


def cheapest_edits(initials: str, faults: list[str | None]) -> str:
    """The letters of the cheapest repair; of equally cheap ones, the first in ASCII order.

    `initials` has the first letter of each row's role (any other letter for a
    role that is not of the grammar).  All deductions of one item begin with
    different letters, so their audits compare by these alone.
    """
    rows = len(initials)
    before = {state: [] for state in range(4)}  # deductions that put a turn in front of a state
    for (state, letter), after in NEXT.items():
        before[after].append((state, letter))
    chosen = bytearray(4 * (rows + 1))
    agenda = [(0, 0, "", rows, state) for state in FINAL]
    while True:
        cost, _, edit, row, state = heappop(agenda)
        item = 4 * row + state
        if chosen[item]:
            continue
        chosen[item] = ord(edit or "-")
        if row == 0 and state == START:
            break
        for earlier, letter in before[state]:
            if WANTED[earlier][0] == letter:
                heappush(agenda, (cost + COST[INSERT], rows - row, INSERT, row, earlier))
        if row == 0:
            continue
        fault, size = faults[row - 1], rows - row + 1
        heappush(agenda, (cost + COST[DELETE], size, DELETE, row - 1, state))
        if fault in (BLANK, DUPLICATE):
            continue
        more = cost + (TRUNCATED_COST if fault else 0)
        for earlier, letter in before[state]:
            if initials[row - 1] == letter:
                heappush(agenda, (more, size, KEEP, row - 1, earlier))
            if WANTED[earlier][0] == letter:
                heappush(agenda, (more + COST[REROLE], size, REROLE, row - 1, earlier))
    edits, row, state = [], 0, START
    while (edit := chr(chosen[4 * row + state])) != "-":
        edits.append(edit)
        if edit != DELETE:
            state = NEXT[state, initials[row] if edit == KEEP else WANTED[state][0]]
        row += edit != INSERT
    return "".join(edits)


class Repair:
    """One conversation: `mark` all its rows, then `edit` them in the same order, then `finish`."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.initials, self.faults, self.seen = conv_id, [], [], set()
        self.edits, self.at, self.row, self.state = None, 0, 0, START

    def mark(self, role: str, key: bytes, blank: bool, truncated: bool) -> None:
        self.initials.append(role[:1] or "-")
        self.faults.append(BLANK if blank else DUPLICATE if key in self.seen else TRUNCATED if truncated else None)
        self.seen.add(key)

    def _apply(self, edit: str, turn: int | None, old_role: str | None, text: str) -> tuple:
        self.at += 1
        role = old_role if edit in (KEEP, DELETE) else WANTED[self.state]
        if edit != DELETE:
            self.state = NEXT[self.state, role[0]]
        fault = None if edit == INSERT else self.faults[self.row]
        self.row += edit != INSERT
        cost = COST[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
        return self.conv_id, turn, fault, edit, cost, old_role, role, text

    def _inserted(self) -> Iterator[tuple]:
        while self.edits[self.at:self.at + 1] == INSERT:
            yield self._apply(INSERT, None, None, "")

    def edit(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        if self.edits is None:
            self.edits, self.seen = cheapest_edits("".join(self.initials), self.faults), None
        yield from self._inserted()
        yield self._apply(self.edits[self.at], turn, role, text)

    def finish(self) -> Iterator[tuple]:
        return self._inserted()


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every edit that repairs the conversations of `turns(conv_id, turn, role, text)`.

    `turn`, `old_role` and `fault` (blank, duplicate, truncated or null) are
    those of the row before the edit, null for an inserted turn.  `edit` is D
    for a deleted turn, I for an inserted one, K for one kept and R for one
    with a new role.  `role` and `text` are what the edit leaves; those of a
    deleted turn are as they were.  The rows of a conversation follow each
    other in one partition, in order.

    Rows are ordered by `turn` (null first), then role, then text (its first 64
    characters, then a digest).  Null roles and texts count as empty; repeated rows are duplicates;
    rows without a `conv_id` are one conversation; other columns are not read.
    An empty table gives an empty result.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    end = F.rtrim(text, F.lit(BLANKS))
    key = (F.left(text, F.lit(64)).alias("start"), F.unhex(F.md5(text)).alias("key"))
    marks = turns.select("conv_id", "turn", role.alias("role"), *key,
                         (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    texts = turns.select("conv_id", "turn", role.alias("role"), *key, text.alias("text"))
    both = marks.withColumn("again", F.lit(False)).unionByName(texts.withColumn("again", F.lit(True)), allowMissingColumns=True)
    types = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("fault", pa.string()), ("edit", pa.string()),
                       ("cost", pa.int64()), ("old_role", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, types, strict=True)], schema=types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair = None
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part, done = batch.slice(start, SLICE_ROWS), []
                for conv_id, turn, role, key, blank, truncated, text, again in zip(
                        *(c.to_pylist() for c in part.columns), strict=True):
                    if repair is None or conv_id != repair.conv_id:
                        done += repair.finish() if repair else []
                        repair = Repair(conv_id)
                    if again:
                        done += repair.edit(turn, role, text)
                    else:
                        repair.mark(role, role.encode() + key, blank, truncated)
                yield table(done)
        if repair:
            yield table(list(repair.finish()))

    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "again", "turn", "role", "start", "key")
    return (ordered.select("conv_id", "turn", "role", "key", "blank", "truncated", "text", "again")
            .mapInArrow(run, EDITS))


class Summary:
    """Counts and digests of one conversation's edits."""

    NAMES = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    LEGAL = ("su", "ua", "au")

    def __init__(self, conv_id: int | None):
        self.conv_id, self.faults, self.illegal, self.cost, self.audit = conv_id, {}, 0, 0, []
        self.turns, self.least, self.last, self.initial, self.digest = 0, None, None, None, sha256()
        self.between = b""

    def add(self, turn: int | None, fault: str | None, edit: str, cost: int, old_role: str | None, role: str, text: str) -> None:
        self.audit.append(edit)
        self.cost += cost
        self.faults[fault] = self.faults.get(fault, 0) + 1
        if edit != DELETE:
            self.digest.update(self.between + f"{role}:{text}".encode())
            self.between = b"\n"
        if edit == INSERT:
            return
        if self.initial is not None:
            self.illegal += self.initial + old_role[:1] not in self.LEGAL
        self.initial = old_role[:1]
        if turn is not None and turn != self.last:
            self.turns, self.last = self.turns + 1, turn
            self.least = turn if self.least is None else self.least

    def row(self) -> tuple:
        gaps = self.last - self.least + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *(self.faults.get(f, 0) for f in (BLANK, DUPLICATE, TRUNCATED)), self.illegal,
                self.cost, "".join(self.audit), self.digest.hexdigest())


def repair_summary(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each of `conversations(conv_id)`: its faults, its repair and a digest of the repaired text.

    `gaps` counts the turn numbers missing between the least and the greatest,
    `illegal` the neighbouring turns whose roles can't follow each other.
    Conversations without rows in `turns` have no faults and an empty repair.
    """
    types = [pa.int64()] * 7 + [pa.string()] * 2

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], list(Summary.NAMES))

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = None
        for batch in batches:
            done = []
            for conv_id, *edit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if summary is None or conv_id != summary.conv_id:
                    done += [summary.row()] if summary else []
                    summary = Summary(conv_id)
                summary.add(*edit)
            yield table(done)
        yield table([summary.row()] if summary else [])

    repaired = repair_turns(turns).mapInArrow(
        summarize, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                   "audit string, repaired_sha256 string").withColumnRenamed("conv_id", "repaired_id")
    ids = conversations.select("conv_id").distinct()
    joined = ids.join(repaired, ids["conv_id"].eqNullSafe(repaired["repaired_id"]), "left").drop("repaired_id")
    return joined.fillna(dict.fromkeys(Summary.NAMES[1:7], 0) | {"audit": "", "repaired_sha256": sha256().hexdigest()})
