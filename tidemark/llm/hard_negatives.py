"""Mining hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are exact integer inner products. Components are scaled to integers, and
their matrices are multiplied modulo a few small primes in single precision,
where every partial sum stays exact. The remainders are then put together to
signed scores by the Chinese remainder theorem. Anchors and rows are cut into
blocks, and each pair of blocks is one group, whose size is bounded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import settle

# Remainders of these are at most 254 in size, so that 64 products of them add up to less than 2^22.
PRIMES = (509, 503, 499, 491, 487, 479, 467)
DIMENSIONS = 64
# Components in a block of rows, and scores held at a time.
BLOCK, TILE = 1 << 22, 1 << 21
# Scores below this are whole numbers in double precision and in the range of all primes together.
LIMIT = float(1 << 52)


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between -prime/2 and prime/2."""
    return x - np.float32(prime) * np.rint(x / np.float32(prime))


def remainders(matrix: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    return [(matrix - p * np.rint(matrix / p)).astype(np.float32) for p in primes]


def inner_products(left: list[np.ndarray], right: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """Exact inner products of all rows of two matrices, given by their remainders.

    The scores are written in digits to the bases of the primes. As the digits
    lie around zero, so do the scores, and negative ones need no correction.
    """
    digits: list[np.ndarray] = []
    scores, weight = 0.0, 1.0
    for k, prime in enumerate(primes):
        digit = np.float32(0)
        for at in range(0, left[k].shape[1], DIMENSIONS):
            part = left[k][:, at:at + DIMENSIONS] @ right[k][:, at:at + DIMENSIONS].T
            digit = _centred(digit + _centred(part, prime), prime)
        for lower, known in zip(primes, digits):
            inverse = pow(lower, -1, prime)
            digit = _centred((digit - known) * np.float32(inverse if 2 * inverse < prime else inverse - prime), prime)
        digits.append(digit)
        scores = scores + weight * digit.astype(np.float64)
        weight *= prime
    return scores


def _matrix(vectors: pa.ChunkedArray, scale: int, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, with zeros after the end of shorter ones."""
    lists = vectors.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    values = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _ranked(anchor: np.ndarray, row: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs by anchor, then by falling score, then by row."""
    order = np.lexsort((row, -score, anchor))
    return anchor[order], row[order], score[order]


def _first(group: np.ndarray, count: int) -> np.ndarray:
    """Which elements are among the first ``count`` of their group, the groups being sorted."""
    return np.arange(len(group)) - np.searchsorted(group, group) < count


def _score_cells(select, primes: tuple[int, ...], scale: int, width: int):
    """A function on one block of anchors and one of rows; ``select(anchors, labels, ids, first, scores)`` yields tables."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows, anchors = rows.sort_by("id"), anchors.sort_by("id")
        if not len(rows) or not len(anchors):
            return select(anchors, np.zeros(0), np.zeros(0, np.int64), 0, np.zeros((0, 0)))
        labels, ids = rows["label"].to_numpy(), rows["id"].to_numpy()
        right = remainders(_matrix(rows["vector"], scale, width), primes)
        left = remainders(_matrix(anchors["vector"], scale, width), primes)
        step = max(1, TILE // len(ids))
        return pa.concat_tables(
            select(anchors, labels, ids, at, inner_products([m[at:at + step] for m in left], right, primes))
            for at in range(0, len(anchors), step))
    return run


def _select_positives(count: int):
    def select(anchors, labels, ids, at, scores):
        own_ids, own_labels = (anchors[c].to_numpy()[at:at + len(scores)] for c in ("id", "label"))
        near, row = np.nonzero((labels == own_labels[:, None]) & (ids != own_ids[:, None]))
        near, row, score = _ranked(near, row, scores[near, row])
        kept = _first(near, count)
        return pa.table({"anchor_id": own_ids[near[kept]], "positive_id": ids[row[kept]],
                         "positive_score": score[kept].astype(np.int64)})
    return select


def _select_negatives(count: int, percent: int):
    def select(anchors, labels, ids, at, scores):
        own_ids, own_labels = (anchors[c].to_numpy()[at:at + len(scores)] for c in ("id", "label"))
        positives = anchors["positives"].slice(at, len(scores)).to_pylist()
        width = max(map(len, positives), default=0)
        # Each anchor's positive scores in columns; what is missing lies below any score.
        tops = np.full((len(scores), width), -np.inf)
        for i, found in enumerate(positives):
            tops[i, :len(found)] = [p["positive_score"] for p in found]
        lows = np.where(tops < 0, np.inf, np.ceil(tops * percent / 100))
        reach = ((labels != own_labels[:, None]) & (scores >= lows.min(axis=1, initial=np.inf)[:, None])
                 & (scores <= tops.max(axis=1, initial=-np.inf)[:, None]))
        near, row = np.nonzero(reach)
        near, row, score = _ranked(near, row, scores[near, row])
        out = []
        for k in range(width):
            fits = (score <= tops[near, k]) & (score >= lows[near, k])
            a, r, s = near[fits], row[fits], score[fits]
            kept = _first(a, count)
            a, r, s = a[kept], r[kept], s[kept]
            out.append(pa.table({
                "anchor_id": own_ids[a], "positive_id": np.array([positives[i][k]["positive_id"] for i in a], np.int64),
                "positive_score": tops[a, k].astype(np.int64), "negative_id": ids[r], "negative_score": s.astype(np.int64)}))
        empty = np.zeros(0, np.int64)
        return pa.concat_tables(out) if out else pa.table(
            {c: empty for c in ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")})
    return select


def _top(rows: DataFrame, group: list[str], score: str, row_id: str, count: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.col(score).desc(), row_id)
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256,
         id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the hardest rows of other labels.

    A component ``x`` counts as ``floor(scale * x)``, and a row's score is its
    inner product with the anchor. Higher scores come first, equal ones by
    smaller id. An anchor's positives are its first other rows of the same
    label; the negatives of a positive are the first rows of another label that
    score at most as high as it and at least ``percent`` hundredths of that.
    Labels and ids are whole numbers. ``is_anchor`` is a condition on ``id``.

    No part take rows without an id or a label, with a null vector or a null,
    infinite or undefined component, and vectors so long that scores may exceed
    2^52. Shorter vectors are filled up with zeros. Of rows with equal ids, the
    one with the least label, then the least vector counts.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * scale).cast("double"), 2))
    known = (rows.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite)
             .groupBy(F.col(id_col).cast("long").alias("id"))
             .agg(F.min(F.struct(F.col(label_col).cast("long").alias("label"), vector.alias("vector"))).alias("row"))
             .select("id", "row.*").withColumn("squares", squares).filter(F.col("squares") < LIMIT))
    known = settle(known, "vectors")
    count, anchors, width, longest = known.agg(F.count("*"), F.count_if(is_anchor), F.max(F.size("vector")),
                                               F.max("squares")).first()
    width = max(1, width or 0)
    needed = next(k for k in range(1, len(PRIMES) + 1) if np.prod(PRIMES[:k], dtype=float) > 2 * (longest or 0) + 1)
    primes = PRIMES[:needed]
    row_blocks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-count * width // BLOCK))
    anchor_blocks = max(1, -(-anchors * width * 4 // BLOCK))

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    cells = ["row_block", "anchor_block"]
    all_rows = (known.select("id", "label", "vector", block(row_blocks).alias("row_block"),
                             every(anchor_blocks).alias("anchor_block")).groupBy(*cells))

    def score(chosen: DataFrame, select, schema: str) -> DataFrame:
        blocks = chosen.withColumn("anchor_block", block(anchor_blocks)).withColumn("row_block", every(row_blocks))
        return blocks.groupBy(*cells).cogroup(all_rows).applyInArrow(_score_cells(select, primes, scale, width), schema)

    chosen = known.filter(is_anchor).select("id", "label", "vector")
    pairs = "anchor_id long, positive_id long, positive_score long"
    found = settle(_top(score(chosen, _select_positives(positives), pairs), ["anchor_id"], "positive_score",
                        "positive_id", positives), "positives")
    listed = found.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    mined = score(settle(chosen.join(listed, "id"), "anchors"), _select_negatives(negatives, percent),
                  f"{pairs}, negative_id long, negative_score long")
    return _top(mined, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
