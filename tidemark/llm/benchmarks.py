"""Finding and removing benchmark passages in training documents.

Benchmark items are cut into word windows. Their hashes form a set that every
task holds in memory; tasks slide the same windows over the documents, look
them up, and compare each hit word by word.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import settle
from tidemark.llm.words import Words, blocks, fold_ascii

WINDOW_WORDS = 13
# Bytes of benchmark text whose windows are held in memory at a time; a larger benchmark takes several passes.
PASS_BYTES = 32 << 20

ALPHANUMERIC = fold_ascii(np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))


def _texts(words: Words, data: np.ndarray) -> list[bytes]:
    raw = data.tobytes()
    return [raw[a:b].lower() for a, b in zip(words.starts, words.ends)]


class Windows:
    """All windows of the benchmark items: hashes by length, and the item ids that hold each window."""

    def __init__(self, items: list[tuple], size: int):
        self.by_length: dict[int, dict[int, dict[tuple, set]]] = {}
        column = pa.array([text for _, text in items], pa.string())
        for first, offsets, data in blocks(column):
            words = Words(offsets, data, ALPHANUMERIC)
            parts = _texts(words, data)
            counts = np.diff(words.first)
            for length in set(np.minimum(counts, size).tolist()) - {0}:
                hashes, at = words.windows(length, short=False)
                owner = np.searchsorted(words.first, at, "right") - 1
                fits = np.minimum(counts, size)[owner] == length
                known = self.by_length.setdefault(length, {})
                for h, i, o in zip(hashes[fits].tolist(), at[fits].tolist(), owner[fits].tolist()):
                    known.setdefault(h, {}).setdefault(tuple(parts[i:i + length]), set()).add(items[first + o][0])
        self.sorted = {n: np.sort(np.fromiter(known, np.uint64, len(known))) for n, known in self.by_length.items()}

    def scan(self, offsets: np.ndarray, data: np.ndarray):
        """Per text: number of words, byte ranges of hit words, and ids of the items found."""
        words = Words(offsets, data, ALPHANUMERIC)
        texts = len(offsets) - 1
        hit, items = np.zeros(len(words.hashes) + 1, np.int64), [set() for _ in range(texts)]
        raw = data.tobytes()
        for length, wanted in self.sorted.items():
            hashes, at = words.windows(length, short=False)
            near = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
            for k in np.flatnonzero(wanted[near] == hashes):
                i = at[k]
                window = tuple(raw[a:b].lower() for a, b in zip(words.starts[i:i + length], words.ends[i:i + length]))
                found = self.by_length[length][int(hashes[k])].get(window)
                if found:
                    hit[i] += 1
                    hit[i + length] -= 1
                    items[int(np.searchsorted(words.first, i, "right")) - 1] |= found
        marked = np.flatnonzero(np.cumsum(hit)[:-1] > 0)
        cut = np.searchsorted(marked, words.first)
        for t in range(texts):
            own = marked[cut[t]:cut[t + 1]]
            yield (int(words.first[t + 1] - words.first[t]), own - words.first[t],
                   words.starts[own] - offsets[t], words.ends[own] - offsets[t], items[t])


def _scan(windows):
    def run(batches):
        for batch in batches:
            rows = [row for _, offsets, data in blocks(batch.column(1)) for row in windows.value.scan(offsets, data)]
            counts, hits, starts, ends, items = zip(*rows) if rows else ([],) * 5
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(hits, longs), pa.array(starts, longs),
                 pa.array(ends, longs), pa.array([sorted(str(i) for i in x if i is not None) for x in items], pa.list_(pa.string()))],
                ["id", "n_words", "hits", "starts", "ends", "items"])
    return run


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: ``n_words``, hit word positions with their byte ranges, and the ``items`` found.

    A window is ``size`` consecutive words of an item, or a whole shorter item.
    Words are runs of ASCII letters and digits and of any non-ASCII characters,
    with A-Z lower-cased. Items without an id are scanned for but not listed.
    Null texts have no words. Only the benchmark is sent to the executors, in
    passes of bounded size; results of several passes are merged by row, so that
    ids may repeat or be null.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.filter(F.length(item_text_col) > 0).select(F.col(item_col).alias("item"),
                                                                F.col(item_text_col).alias("text"))
    size_of = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size_of // PASS_BYTES
    if passes > 1:
        rows = settle(rows.select(F.struct(F.monotonically_increasing_id().alias("row"), "id").alias("id"), "text"), "rows")
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, n_words bigint, hits array<bigint>, "
              "starts array<bigint>, ends array<bigint>, items array<string>")
    parts = []
    for k in range(passes):
        chosen = items.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        windows = spark.sparkContext.broadcast(Windows([(r.item, r.text) for r in chosen], size))
        found = rows.mapInArrow(_scan(windows), schema)
        parts.append(found if passes == 1 else settle(found, "hits"))
    if passes == 1:
        return parts[0]
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)
    merged = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
              for c in ("hits", "starts", "ends", "items")]
    return every.groupBy("id").agg(F.first("n_words").alias("n_words"), *merged).withColumn("id", F.col("id.id"))


def report(docs: DataFrame, benchmark: DataFrame, **columns) -> DataFrame:
    """Per document: words, hit words, items found with a digest of their ids, and whether it is contaminated.

    A document is contaminated when hit words make up at least a twentieth of it.
    """
    found = contamination(docs, benchmark, **columns)
    return found.select(F.col("id").alias(columns.get("id_col", "doc_id")), "n_words",
                        F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        F.expr("size(hits) > 0 and 20 * size(hits) >= n_words").alias("contaminated"))
