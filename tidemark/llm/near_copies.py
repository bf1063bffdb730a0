"""Groups of near-duplicate documents by circulant MinHash, banding and exact comparison.

A document is the set of its word shingles. One random permutation places the
shingles, and circular shifts of a second one give every coordinate of the
signature, so all coordinates are read from one table. Documents that agree in
a whole band of coordinates are candidates; a link needs the exact Jaccard
similarity of the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import settle
from tidemark.llm.words import FOLDED, ODD, Words, blocks, mix

# A pair at similarity s misses every band with probability (1 - s**ROWS)**BANDS:
# 2e-8 at 0.85 and 7e-6 at 0.80.
BANDS, ROWS = 30, 5
PLACES = 1 << 22
PIVOT_ROUNDS = 2
# A shingle in at most this many sets is rare: all sets with it may meet each other.
RARE = 64
SKETCH_BITS = 1024


@cache
def _shifted(coordinates: int) -> np.ndarray:
    """Row p holds the second permutation's values for place p under each circular shift."""
    order = np.random.default_rng(20).permutation(PLACES).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[:coordinates]]), coordinates)


def signature(shingles: np.ndarray) -> np.ndarray:
    """All coordinates of one set of hashed shingles."""
    table = _shifted(BANDS * ROWS)
    places = (shingles >> np.uint64(42)).astype(np.int64)  # the first permutation, cut to PLACES
    lowest = [table[places[i:i + 2048]].min(axis=0) for i in range(0, len(places), 2048)]
    return np.min(lowest, axis=0)


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, which holds every ``BANDS``-th coordinate."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in coordinates.reshape(ROWS, BANDS).astype(np.uint64):
        keys = mix(keys * ODD + row)
    return keys


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, offsets, data in blocks(column):
        words = Words(offsets, data, FOLDED)
        found, at = words.windows(size)
        cut = np.searchsorted(at, words.first)
        for lo, hi in zip(cut[:-1], cut[1:]):
            yield np.unique(found[lo:hi])


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each of ``SKETCH_BITS`` places, as 64-bit words.

    Two sets differ in at least as many shingles as their sketches differ in bits.
    """
    counts = np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _signatures(size: int):
    def run(batches):
        for batch in batches:
            counts, digests, bands = [], [], []
            for shingles in shingle_sets(batch.column(1), size):
                counts.append(len(shingles))
                spread = mix(shingles + ODD)
                digests.append(b"" if not len(shingles) else b"%016x%016x" % (int(shingles.sum()), int(spread.sum())))
                bands.append(band_keys(signature(shingles)).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["id", "n", "digest", "bands"])
    return run


def _sets(size: int):
    def run(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), size))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                 pa.array([parity_sketch(s) for s in sets], pa.list_(pa.int64()))], ["id", "shingles", "sketch"])
    return run


def links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets have at least ``percent`` of their union in common."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b"))
    common = F.size(F.array_intersect("left", "right"))
    return both.filter(100 * common >= percent * (F.size("left") + F.size("right") - common)).select("a", "b")


def own_shingles(sets: DataFrame) -> DataFrame:
    """How many shingles of each set occur in no other: ``(id, own)``; sets without any are left out."""
    once = (sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle")
            .agg(F.min("id").alias("id"), F.count("*").alias("n")).filter("n = 1"))
    return once.groupBy("id").agg(F.count("*").alias("own"))


def pivot_pairs(banded: DataFrame, labels: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each set with one pivot per band that it is in, where their sizes and own shingles allow a link: ``(a, b)``."""
    now = banded.join(labels, "id")
    other = {"id": "b", "n": "m", "label": "other", "own": "theirs"}
    pivots = now.groupBy("band").agg(F.min(F.struct(F.xxhash64("id", F.lit(turn)), *other)).alias("pivot"))
    pairs = now.join(pivots.select("band", *[F.col(f"pivot.{k}").alias(v) for k, v in other.items()]), "band")
    # The two share at most what each of them shares with anyone, which also bounds their union from below.
    return _ordered(pairs.filter("label != other")
                    .filter(f"{100 + percent} * least(n - own, m - theirs) >= {percent} * (n + m)"))


def open_pairs(banded: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` in bands of several components that may be linked across them.

    Shingles are ordered from rare to frequent. Linked sets of which the first
    common shingle is rare have it among their first ``n - percent * n + 1``,
    and meet by it. Other linked sets have only frequent shingles in common,
    so these must make up ``percent`` of either; such sets meet in their bands.
    There, sets of the band's commonest component meet only those of others,
    and a pair goes on only if its sketches differ in no more bits than linked
    sets may differ in shingles.
    """
    now = banded.join(labels, "id")
    several = now.groupBy("band").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).filter("lo < hi")
    now = settle(now.join(several, "band", "left_semi"), "open-bands")
    members = now.select("id", "n", "label", "own").distinct()
    shingles = sets.join(members, "id", "left_semi").select("id", F.explode("shingles").alias("shingle"))
    rare = shingles.groupBy("shingle").agg(F.count("*").alias("f")).filter(F.col("f") <= RARE)
    ranked = settle(shingles.join(rare, "shingle").groupBy("id")
                    .agg(F.array_sort(F.collect_list(F.struct("f", "shingle"))).alias("rare")), "rare-shingles")

    heads = members.join(ranked, "id").select(
        "id", "n", "label", "own", F.explode(F.expr(f"slice(rare, 1, int(n - ceil({percent} * n / 100) + 1))")).alias("head"))
    heads = heads.filter("head.f > 1").select("id", "n", "label", "own", F.col("head.shingle").alias("shingle"))
    other = {"id": "b", "n": "m", "label": "other", "own": "theirs"}
    by_rare = (heads.join(heads.withColumnsRenamed(other), "shingle").filter("label < other")
               .filter(f"{100 + percent} * least(n - own, m - theirs) >= {percent} * (n + m)"))

    frequent = now.join(ranked.select("id", F.size("rare").alias("r")), "id", "left") \
        .withColumn("rest", F.col("n") - F.coalesce("r", F.lit(0))).drop("r").filter(f"100 * rest >= {percent} * n")
    commonest = (frequent.groupBy("band", "label").agg(F.count("*").alias("k"))
                 .groupBy("band").agg(F.max(F.struct("k", "label")).alias("top"), F.count("*").alias("labels"))
                 .filter("labels > 1").select("band", F.col("top.label").alias("most")))
    frequent = frequent.join(sets.select("id", "sketch"), "id")
    fewer = frequent.join(commonest, "band").filter("label != most").drop("most")
    differing = " + ".join(f"bit_count(sketch[{k}] ^ other_sketch[{k}])" for k in range(SKETCH_BITS // 64))
    by_band = (fewer.join(frequent.withColumnsRenamed(other | {"rest": "others", "sketch": "other_sketch"}), "band")
               .filter("label != other").filter(f"{100 + percent} * least(rest, others) >= {percent} * (n + m)")
               .filter(f"{100 + percent} * ({differing}) <= {100 - percent} * (n + m)"))
    return _ordered(by_rare.select("id", "b").union(by_band.select("id", "b")))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Map each node of ``(a, b)`` edges to the smallest node that it can reach: ``(id, component)``.

    Alternating star operations: first every larger neighbour of a node, then
    every smaller one, is linked to the smallest neighbour, until each node has
    one edge to the smallest of its component. The number of edges never grows.
    """
    def stars(pairs: DataFrame) -> DataFrame:
        lowest = pairs.groupBy("u").agg(F.min("v").alias("low"))
        return pairs.join(lowest.select("u", F.least("u", "low").alias("low")), "u")

    edges = settle(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .filter("u != v").distinct(), "edges")
    while True:
        ends = edges.select(F.col("u").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            edges.select("v", F.lit(0), F.lit(1)))
        if ends.groupBy("id").agg(F.sum("up").alias("up"), F.sum("down").alias("down")).filter("up > 1 or up > 0 and down > 0").isEmpty():
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        around = edges.union(edges.select(F.col("v"), F.col("u")))
        large = stars(around).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        small = stars(large)
        edges = settle(small.select(F.col("v").alias("u"), F.col("low").alias("v"))
                       .union(small.select("u", F.col("low").alias("v"))).filter("u != v").distinct(), "edges")


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when their shingle sets share at least
    ``percent`` of their union; ``component_id`` is the smallest id that links
    reach, and only that document is kept. Words are split at ASCII white
    space and A-Z are lower-cased. A text shorter than a shingle is one
    shingle. Null and empty texts are linked with nothing. Rows that repeat an
    id share one result; a row without an id is kept and has no component.

    Equal sets are compared once, through one representative. A large group of
    near copies is not compared pair by pair: each representative first meets
    one pivot per shared band. Only bands that still hold several components
    afterwards are searched further, by rare shingles first.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    prints = settle(rows.mapInArrow(_signatures(shingle_words), f"id {id_type}, n bigint, digest binary, "
                                                                "bands array<bigint>"), "signatures")
    firsts = prints.filter("n > 0 and id is not null").groupBy("digest").agg(F.min("id").alias("rep"))
    prints = settle(prints.join(firsts, "digest", "left")
                    .select("id", "n", "rep", F.expr("if(id = rep, bands, null)").alias("bands")), "members")

    banded = prints.filter("id = rep").select("id", "n", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).filter("lo < hi")
    banded = settle(banded.join(shared.select("band"), "band"), "bands")
    ids = banded.select("id").distinct()
    sets = settle(rows.join(ids, "id", "left_semi")
                  .mapInArrow(_sets(shingle_words), f"id {id_type}, shingles array<bigint>, sketch array<bigint>"), "sets")
    labels = settle(ids.join(own_shingles(sets), "id", "left")
                    .select("id", F.col("id").alias("label"), F.coalesce("own", F.lit(0)).alias("own")), "labels")
    found = None
    for turn in range(PIVOT_ROUNDS + 1):
        pairs = (pivot_pairs(banded, labels, turn, percent) if turn < PIVOT_ROUNDS
                 else open_pairs(banded, labels, sets, percent))
        new = settle(links(pairs, sets, percent), "links")
        if new.isEmpty():
            continue
        found = new if found is None else found.union(new)
        reached = components(found)
        labels = settle(labels.select("id", "own").join(reached, "id", "left")
                        .select("id", F.coalesce("component", "id").alias("label"), "own"), "labels")
    members = prints.join(labels.select(F.col("id").alias("rep"), "label"), "rep", "left")
    component = F.coalesce("label", "rep", "id")
    return members.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                          F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
