"""The trie of conversations against one built turn by turn."""

import hashlib
import random
from collections import defaultdict

import pytest

from cellarlake.llm.prefix_trie import conversation_trie


def plain_trie(rows, silent=()):
    convs = defaultdict(list, {c: [] for c in silent})
    for conv, turn, role, text in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv in sorted(convs):
        path = tuple(turn[2:] for turn in sorted(convs[conv]))
        for d in range(len(path) + 1):
            members[path[:d]].append((conv, len(path) == d))
    out = []
    for path, its in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = ",".join(str(c) for c, last in its if last)
        out.append((
            its[0][0], len(path), members[path[:-1]][0][0] if path else None, len(its),
            sum(len(p) == len(path) + 1 for p in below),
            sum(not any(q[:-1] == p for q in below if q) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p),
            hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


def made_up_turns(seed):
    """Made-up chats of a few texts, so that many begin alike; one is long."""
    draw = random.Random(seed)
    rows = [(c, t, draw.choice(["user", None]), draw.choice(["a b", "a  b\n", "", None, "é c d"]))
            for c in range(60) for t in range(draw.choice([1, 2, 3, 5]))]
    rows += [(c, t, "user", "a b") for c in (70, 71, 72) for t in range(90)]
    return rows + [(5, None, "user", "first"), (None, 1, "user", "in no chat")] * 2


@pytest.mark.parametrize("block_nodes", [7, 20_000])
def test_trie_equals_one_built_turn_by_turn(spark, block_nodes):
    rows = made_up_turns(3)
    df = spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn long, role string, "
                               "text string, node int").repartition(4)
    silent = spark.createDataFrame([(1,), (500,), (501,)], "conv_id long")
    got = conversation_trie(df, silent, block_nodes).collect()
    assert sorted((tuple(r)[:8] for r in got), key=lambda r: r[:2]) == plain_trie(rows, (500, 501))
    # Depth-first order: each node comes after its parent, before later branches.
    order = sorted(got, key=lambda r: r["place"])
    assert order[0]["depth"] == 0
    assert all(b["depth"] <= a["depth"] + 1 for a, b in zip(order, order[1:]))


def test_no_turns_give_no_nodes(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie(df).collect() == []
