"""The prefix trie against a plain dictionary of beginnings; all turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from tidemark.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, node string, shard int, bytes int"


def brute(conversations):
    """One tuple per beginning, worked out from the list of all conversations that start so."""
    nodes = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(conv)
    below = {n: [m for m in nodes if m[:len(n)] == n] for n in nodes}
    children = {n: [m for m in below[n] if len(m) == len(n) + 1] for n in nodes}
    out = []
    for node, convs in nodes.items():
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        saved = sum((len(nodes[m]) - 1) * len(m[-1][1].encode()) for m in below[node] if m)
        out.append((min(convs), len(node), min(nodes[node[:-1]]) if node else None, len(convs), len(children[node]),
                    sum(not children[m] for m in below[node]), saved,
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("shard_ids", [3, 512])
def test_same_as_a_dictionary(spark, monkeypatch, shard_ids):
    # Workers load the module anew, so only the width of the shards changes, which the plan holds.
    monkeypatch.setattr(prefixes, "SHARD_IDS", shard_ids)
    rng = random.Random(5)
    conversations = {c: [(rng.choice("ua"), rng.choice(["", "hé", "so", "long text"])) for _ in range(rng.choice([1, 2, 3, 9]))]
                     for c in [*range(-4, 40), 10**12]}
    conversations[7] = conversations[8] = conversations[3]
    rows = [(c, i, *turn, "x", 1, 1) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    rows += [(50, None, None, None, "x", 1, 1), (50, 0, "u", "so", "x", 1, 1), (None, 0, "u", "no id", "x", 1, 1)]
    conversations |= {50: [("", ""), ("u", "so")], 60: [], -9: []}
    rng.shuffle(rows)
    silent = spark.createDataFrame([(60,), (-9,), (3,)], "conv_id long")
    got = prefixes.prefix_nodes(spark.createDataFrame(rows, SCHEMA), silent)
    assert sorted(map(tuple, got.collect())) == brute(conversations)


def test_no_conversations(spark):
    assert prefixes.prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_and_equal_turn_numbers(spark):
    rows = [(1, 0, "u", "a", "x", 1, 1), (1, 0, "u", "a", "x", 1, 1), (2, 0, "u", "b", "x", 1, 1), (2, 0, "u", "a", "x", 1, 1),
            (3, 0, "u", "a", "x", 1, 1), (3, 0, "u", "b", "x", 1, 1)]
    got = {(r.conv_id, r.depth): r.n_convs for r in prefixes.prefix_nodes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1, 0] == 3 and sum(depth == 2 for _, depth in got) == 2, "turns of one number have one order"
