"""The prefix tree equals one built with dictionaries, however it is cut into crown and bushes."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from marketlens.llm.prefix_trie import assign_slots, count_prefixes

SCHEMA = "conv_id bigint, turns array<struct<role:string,content:string>>, depth string"


def conversations():
    """Conversations made up for the test: shared openings, many copies, a long one, nulls."""
    rng = random.Random(4)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["", None, "é" * 3, "hello", "ok", "?"]))
    stems = [[turn() for _ in range(rng.randrange(5))] for _ in range(6)]
    turns = [rng.choice(stems) + [turn() for _ in range(rng.randrange(4))] for _ in range(200)]
    turns += [stems[0] + [("user", "again")] * 3] * 120 + [[("user", "long")] * 3000, [], None]
    ids = rng.sample(range(10_000), len(turns))
    return [(i, t, "x") for i, t in zip(ids, turns)]


def brute(rows):
    members, children = defaultdict(list), defaultdict(list)
    paths = {i: [(r or "", c or "") for r, c in turns or []] for i, turns, _ in rows}
    for i, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(i)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = children[node]
        leaves[node] = sum(leaves[c] for c in own) or 1
        saved[node] = sum(saved[c] for c in own) + (
            (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
        if node:
            children[node[:-1]].append(node)
    return sorted((
        min(some), len(node), min(members[node[:-1]]) if node else -1, len(some), len(children[node]), leaves[node],
        saved[node], hashlib.sha256(",".join(str(i) for i in sorted(some) if len(paths[i]) == len(node)).encode())
        .hexdigest()) for node, some in members.items())


@pytest.mark.parametrize("small_bush", [0, 5, 100, 10_000])
def test_equals_a_tree_of_dictionaries(spark, small_bush):
    rows = conversations()
    found = count_prefixes(spark.createDataFrame(rows, SCHEMA).repartition(6), small_bush).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == brute(rows)


def test_without_conversations(spark):
    assert count_prefixes(spark.createDataFrame([], SCHEMA)).count() == 0
    assert count_prefixes(spark.createDataFrame([(None, [], "x")], SCHEMA)).count() == 0


def test_slots_have_no_gaps_and_are_not_shared():
    rng = np.random.default_rng(1)
    high, low = rng.integers(-50, 50, 20_000), rng.integers(0, 100, 20_000)
    slots, n = assign_slots(high, low)
    assert set(slots.tolist()) == set(range(n))
    assert len(set(zip(high.tolist(), low.tolist(), slots.tolist()))) == n == len(set(zip(high.tolist(), low.tolist())))
