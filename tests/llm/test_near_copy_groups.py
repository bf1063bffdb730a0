"""Near-copy groups against a comparison of all pairs, on texts made up for the tests."""

import random

import numpy as np

from tidemark.llm import near_copies as groups
from tidemark.llm.near_copies import near_copies, parity_sketch


def _shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _components(rows, size, percent):
    sets = {i: _shingles(text, size) for i, text in rows}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {i: top(i) for i in sets}


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + 1] = rng.choice([[], [words[at]] * 2, [f"new{rng.randrange(20)}"]])
    return " ".join(words)


def test_a_large_group_of_varied_copies(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    rows = [(i, _edited(rng, base, rng.randrange(10))) for i in range(400)]
    rows += [(1000 + i, " ".join(f"u{rng.randrange(90)}" for _ in range(60))) for i in range(20)]
    rows += [(2000, None), (2001, ""), (2002, "two words"), (2003, "Two  Words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_copies(docs, 3, 85).collect()}
    want = _components(rows, 3, 85)
    assert got == want
    assert 20 < len({want[i] for i in range(400)}) < 400


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(3)
    for size in (0, 1, 50, 5000):
        common = rng.integers(0, 1 << 63, size, np.uint64)
        left = np.concatenate([common, rng.integers(0, 1 << 63, 30, np.uint64)])
        right = np.concatenate([common, rng.integers(0, 1 << 63, 9, np.uint64)])
        assert np.bitwise_count((parity_sketch(left) ^ parity_sketch(right)).view(np.uint64)).sum() <= 39


def test_components_that_are_stars_are_not_searched_again(spark, monkeypatch):
    written, settle = [], groups.settle
    monkeypatch.setattr(groups, "settle", lambda df, purpose: written.append(purpose) or settle(df, purpose))

    def components(*edges):
        written.clear()
        return dict(groups.components(spark.createDataFrame(edges, "a long, b long")).collect())

    assert components((1, 2), (3, 1), (5, 4), (4, 5)) == {2: 1, 3: 1, 5: 4}
    assert written == ["edges"]
    assert components((9, 8), (8, 7), (7, 6), (6, 5), (2, 3), (4, 4)) == {9: 5, 8: 5, 7: 5, 6: 5, 3: 2}
