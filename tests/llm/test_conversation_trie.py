"""The conversation trie against a plain recomputation over all prefixes of made-up conversations."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from logwatch.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, node string, path int"


def brute_force(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members, ends = defaultdict(set), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
        ends[tuple(turns)].append(conv_id)
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        leaves = sum(not any(m[:len(n)] == n and len(m) > len(n) for m in below) for n in below)
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                    sum(len(n) == len(node) + 1 for n in below), leaves, saved,
                    sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def chats():
    # Made up: many conversations share their start or are equal, others are starts of longer ones.
    rng = random.Random(5)
    shared = [("user", f"é {i}") for i in range(12)]
    out = {i: shared[:rng.choice([6, 9, 12])] + [(rng.choice(["user", "assistant"]), str(rng.randrange(3)))
                                                 for _ in range(rng.randrange(4))] for i in range(60)}
    out |= {100 + i: shared for i in range(30)} | {200 + i: [("", f"own {i}"), ("user", "")] for i in range(10)}
    return out | {300: [], 301: [], -7: [("user", "é 0")], 302: [("us", "eré 0")]}


@pytest.mark.parametrize("container", [2, 5, 1000])
def test_nodes_equal_all_prefixes(spark, chats, container, monkeypatch):
    monkeypatch.setattr(conversation_trie, "LISTED", 7)
    rows = [(c, i if i else None, role or None, text or None, "clash", 1)
            for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    listed = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    found = conversation_trie.trie_summary(turns, listed, container)
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute_force(chats)


def test_parents_and_ends_are_nodes(spark, chats):
    rows = [(c, i, role, text, "clash", 1) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "é 0", None, None), (5, 99, "user", "x" * 100_000, None, None), rows[0]]
    nodes, ends = conversation_trie.conversation_trie(spark.createDataFrame(rows, TURNS), container=4)
    known = {bytes(r.node): r for r in nodes.collect()}
    assert len(known) == nodes.count()
    assert sum(r.parent is None for r in known.values()) == 1
    assert all(r.depth == known[bytes(r.parent)].depth + 1 for r in known.values() if r.parent)
    assert {r.conv_id for r in ends.collect() if bytes(r.node) in known} == {r[0] for r in rows}


def test_no_conversations_have_no_nodes(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversation_trie.trie_summary(none).count() == 0
    listed = spark.createDataFrame([(4,), (2,)], "conv_id long")
    root = conversation_trie.trie_summary(none, listed).collect()
    assert [tuple(r) for r in root] == [(2, 0, None, 2, 0, 1, 0, sha256(b"2,4").hexdigest())]
