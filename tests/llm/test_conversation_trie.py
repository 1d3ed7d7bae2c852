import hashlib

import numpy as np
import pytest

from shoplens.llm.conversation_trie import gather_turns, grow_trie

TURNS = "conv_id long, turns array<struct<role: string, text: string>>"


def all_beginnings(chats):
    """Expected rows from every beginning of every conversation."""
    members, ends = {}, {}
    for conv_id, turns in chats:
        turns = tuple(turns)
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
        ends.setdefault(turns, []).append(conv_id)
    rows = {}
    for node in sorted(members, key=len, reverse=True):
        below = [rows[n] for n in rows if len(n) == len(node) + 1 and n[:-1] == node]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        ids = ",".join(map(str, sorted(ends.get(node, []))))
        rows[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None,
                      len(members[node]), len(below), sum(r[5] for r in below) or 1,
                      saved + sum(r[6] for r in below), hashlib.sha256(ids.encode()).hexdigest())
    return sorted(rows.values(), key=repr)


def grown(spark, chats, **options):
    return sorted((tuple(r) for r in grow_trie(spark.createDataFrame(chats, TURNS), **options).collect()),
                  key=repr)


@pytest.mark.parametrize("capacity", [1, 6, 10_000])
def test_random_conversations(spark, capacity):
    """Containers that burst down to single conversations, a few times, and never."""
    draw = np.random.default_rng(3)
    # Turns made up for this test.
    said = [("user", "hi"), ("user", "hello there"), ("assistant", "hi"), ("", "é漢\U0001f600")]
    chats = [(int(i), [said[draw.integers(4) if draw.random() < 0.4 else 0]
                       for _ in range(draw.integers(0, 6))]) for i in draw.permutation(150)]
    assert grown(spark, chats, capacity=capacity) == all_beginnings(chats)


def test_odd_conversations(spark):
    # Turns made up for this test: roles and texts that read alike when joined.
    chats = [(5, [("a", "b:c")]), (7, [("a:b", "c")]), (-2, [("", "")]), (9, []), (3, []),
             (100, [("u", "x" * 100_000)] * 40), (20, [("u", "x" * 100_000)] * 39)]
    assert grown(spark, chats, capacity=2) == all_beginnings(chats)
    assert grown(spark, [(None, [("a", "b")])]) == grown(spark, []) == []
    assert grown(spark, [(4, [])]) == all_beginnings([(4, [])])


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 10, "b", "last", 0), (1, 2, None, "mid", 0), (1, None, "a", None, 0), (1, 2, None, "mid", 0),
            (None, 1, "x", "y", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in gather_turns(turns).collect()}
    assert got == {1: [("a", ""), ("", "mid"), ("", "mid"), ("b", "last")], None: [("x", "y")]}
