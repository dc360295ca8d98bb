"""Conversation repair against an exhaustive search, on made-up turns."""

from __future__ import annotations

import random
import re
from functools import lru_cache
from hashlib import sha256

import pytest

from logwatch.llm.conversation_repair import cheapest_edits, repair_summary, repair_turns

TURNS = "conv_id long, turn long, role string, text string, key int, again string"


def brute_force(rows: list[tuple[str, str]]) -> tuple:
    """Least (cost, audit, repaired rows) over all lists of edits with up to three inserted turns in a row."""
    faults = []
    for i, (role, text) in enumerate(rows):
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in rows[:i] else
                      "truncated" if last[0] not in ".!?" else None)

    @lru_cache(None)
    def best(i: int, done: str, inserted: int):
        # Only what the grammar can still tell apart is passed on: the end of the roles so far.
        found = [(0, "", ())] if i == len(rows) and re.fullmatch("(s?(ua)+)?", done) else []

        def then(cost, letter, out, role, next_i, n):
            roles = done + role
            if not re.fullmatch("s?(ua)*u?", roles):
                return
            roles = re.sub("^(s?ua)(ua)+", r"\1", roles)
            if rest := best(next_i, roles, n):
                found.append((cost + rest[0], letter + rest[1], out + rest[2]))

        if inserted < 3:
            for role in ("user", "assistant"):
                then(3, "I", ((role, ""),), role[0], i, inserted + 1)
        if i < len(rows):
            role, text = rows[i]
            then(4, "D", (), "", i + 1, 0)
            if faults[i] in (None, "truncated"):
                extra = 3 if faults[i] else 0
                then(extra, "K", (rows[i],), role[:1] or "-", i + 1, 0)
                for new in ("user", "assistant"):
                    then(3 + extra, "R", ((new, text),), new[0], i + 1, 0)
        return min(found, default=None)

    cost, audit, out = best(0, "", 0)
    return faults, cost, audit, sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


@pytest.fixture(scope="module")
def chats():
    # Made up: turns with missing, wrong and repeated roles and texts.
    rng = random.Random(11)
    return {i: [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
                 rng.choice(["Yes.", "No!", "so", " \n", "", "Why? ", f"é{rng.random()}.", f"{rng.random()}."]))
                for _ in range(rng.randrange(1, 9))] for i in range(300)}


def test_repairs_equal_an_exhaustive_search(spark, chats):
    rows = [(c, 2 * i + 1, role or None, text or None, 0, "clash") for c, turns in chats.items()
            for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS).repartition(7)
    listed = spark.createDataFrame([(c,) for c in [*chats, 900]], "conv_id long")
    found = {r.conv_id: r for r in repair_summary(turns, listed).collect()}
    assert len(found) == len(chats) + 1
    assert tuple(found[900]) == (900, 0, 0, 0, 0, 0, 0, "", sha256().hexdigest())
    for c, conversation in chats.items():
        faults, cost, audit, digest = brute_force(conversation)
        r = found[c]
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, digest), conversation
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.gaps == len(conversation) - 1
        pairs = zip(conversation, conversation[1:], strict=False)
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairs)


def test_repaired_turns_are_sound(spark, chats):
    rows = [(c, i, role, text, 0, None) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    rows += [(None, None, None, None, None, None), (None, 3, "user", "No id.", None, None), rows[0], rows[0],
             (7, None, "system", "x" * 100_000 + ".", 1, "")]
    repaired = {}
    for r in repair_turns(spark.createDataFrame(rows, TURNS)).collect():
        repaired.setdefault(r.conv_id, []).append(r)
    assert sum(r.edit != "I" for edits in repaired.values() for r in edits) == len(rows)
    for edits in repaired.values():
        assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in edits if r.edit != "D"))
        assert all(r.edit == "D" for r in edits if r.fault in ("blank", "duplicate"))
    assert repaired[7][0].text.startswith("xxx") and repaired[7][0].edit == "K"


def test_long_and_empty_conversations(spark):
    assert cheapest_edits("", []) == ""
    assert cheapest_edits("ua" * 50_000, [None] * 100_000) == "K" * 100_000
    none = spark.createDataFrame([], TURNS)
    assert repair_turns(none).count() == 0
    assert repair_summary(none, none).count() == 0
