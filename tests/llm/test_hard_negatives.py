"""Hard negatives against scores worked out one by one; all vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, id string, squares int, rank string"


def brute(rows, anchors, positives, negatives, percent):
    """The least label, then the least vector of each id counts; scores are Python integers."""
    known = {}
    for vec_id, vector, label, *_ in rows:
        if None in (vec_id, vector, label) or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        row = (label, [float(np.float32(x)) for x in vector])
        known[vec_id] = min(known.get(vec_id, row), row)
    scaled = {i: [math.floor(256 * x) for x in v] for i, (_, v) in known.items()}
    out = []
    for a in filter(anchors, known):
        scores = {i: sum(x * y for x, y in zip(scaled[a], v)) for i, v in scaled.items()}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if i != a and known[i][0] == known[a][0]][:positives]:
            near = [i for i in order if known[i][0] != known[a][0]
                    and percent * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out += [(a, p, k + 1, n, scores[p], scores[n]) for k, n in enumerate(near[:negatives])]
    return sorted(out)


def rows_of(rng, count, width, size=1.0):
    return [(i, [rng.gauss(0.1, 0.2) * size for _ in range(width)], rng.randrange(3), "x", 1, "r") for i in range(count)]


@pytest.mark.parametrize("width,size", [(3, 1.0), (70, 1.0), (5, 3000.0)])
def test_same_as_one_by_one(spark, monkeypatch, width, size):
    rng = random.Random(width)
    rows = rows_of(rng, 150, width, size)
    rows += [(200 + i, rows[4][1], i % 3, "x", 1, "r") for i in range(40)]  # many equal vectors, so many ties
    rows += [(4, rows[4][1], 0, "x", 1, "r"), rows[5], (300, None, 1, "x", 1, "r"), (301, rows[1][1], None, "x", 1, "r"),
             (302, [float("nan")] * width, 1, "x", 1, "r"), (303, [None] * width, 1, "x", 1, "r"),
             (304, [float("inf")] * width, 1, "x", 1, "r"), (305, rows[1][1][:2], 2, "x", 1, "r"), (306, [], 1, "x", 1, "r"),
             (None, rows[1][1], 1, "x", 1, "r")]
    monkeypatch.setattr(hn, "BLOCK", 64 * width)  # many blocks of both kinds
    monkeypatch.setattr(hn, "TILE", 50)
    got = hn.mine(spark.createDataFrame(rows, SCHEMA), F.col("id") % 4 == 0, positives=3, negatives=4)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = brute(rows, lambda i: i % 4 == 0, 3, 4, 80)
    assert want and sorted(map(tuple, got.collect())) == want


def test_tables_without_pairs(spark):
    rows = rows_of(random.Random(1), 10, 4)
    table = spark.createDataFrame(rows, SCHEMA)
    assert hn.mine(table.limit(0), F.col("id") % 2 == 0).count() == 0
    assert hn.mine(table, F.col("id") > 99).count() == 0
    assert hn.mine(table.withColumn("label", F.lit(1)), F.col("id") % 2 == 0).count() == 0


def test_products_are_exact_up_to_the_limit():
    rng = np.random.default_rng(3)
    top = 2 ** 26 // 4
    a, b = rng.integers(-top, top, (2, 9, 16)).astype(float)
    got = hn.inner_products(hn.remainders(a, hn.PRIMES), hn.remainders(b, hn.PRIMES), hn.PRIMES)
    want = [[sum(int(x) * int(y) for x, y in zip(r, s)) for s in b] for r in a]
    assert got.astype(np.int64).tolist() == want
