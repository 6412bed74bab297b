"""The tree of beginnings against one built in Python, on made-up chats."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from shelfwise.llm import conversations


def tree(chats):
    """The rows that belong to ``chats`` (id -> list of (role, text))."""
    nodes = {}
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = sum(not any(q[:len(p)] == p and len(q) > len(p) for q in below) for p in below)
        spared = sum((len(nodes[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(map(str, sorted(c for c in members if len(chats[c]) == len(path))))
        rows.append((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), len(children), leaves, spared,
                     sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def chats(rng):
    made = {}
    for c in range(120):
        made[c * 5000 - 7000] = [(rng.choice(["user", ""]), rng.choice(["", "hello", "hello there", "a  b\tc"])) for _ in range(rng.randint(0, 5))]
    long = [("user", f"turn {n}") for n in range(300)]
    made |= {1: long, 2: long, 3: long[:150] + [("user", "else")] + long[150:], 4: long[:299], 5: [("ab", "c")], 6: [("a", "bc")]}
    return made


@pytest.mark.parametrize("cells", [8, 1 << 20])
def test_tree_equals_one_built_in_memory(spark, cells):
    made = chats(random.Random(8))
    rows = [(c, n if n else None, role or None, text or None, "x") for c, turns in made.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, part string")
    ids = spark.createDataFrame([(c,) for c in [*made, None, 1]], "conv_id long")
    found = conversations.prefix_tree(turns, ids, most_cells=cells).collect()
    assert sorted(map(tuple, found), key=str) == tree(made)


def test_one_conversation_over_many_parts(spark):
    """Its rows are all equal, so that nothing but their number tells them apart."""
    turns = spark.createDataFrame([(9, 1, "user", "again and again")] * 3000, "conv_id long, turn long, role string, text string")
    found = conversations.prefix_tree(turns.repartition(6)).orderBy("depth").collect()
    assert [r["depth"] for r in found] == list(range(3001)) and {r["n_leaves"] for r in found} == {1}


def test_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.prefix_tree(turns).count() == 0
    ids = spark.createDataFrame([(4,), (30,)], "conv_id long")
    assert [tuple(r) for r in conversations.prefix_tree(turns, ids).collect()] == tree({4: [], 30: []})
