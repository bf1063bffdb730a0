"""Near-duplicate series: sources whose newest valid payloads share nearly all lines.

Candidates come from MinHash signatures cut into bands (locality-sensitive
hashing): two sources become a candidate pair when all hashes of some band
agree. With 16 bands of 8 hashes a pair of Jaccard similarity 0.95 is missed
with probability about 3e-8, while pairs below 0.5 rarely become candidates.
Every candidate is then verified exactly on the line sets themselves, so the
reported similarity is exact and nothing below the threshold is reported.
The line set of a source is taken from its single newest payload; no rows are
gathered per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import lines
from tidemark.operators import fetch_log, payloads

N_BANDS = 16
ROWS_PER_BAND = 8
MIN_SIMILARITY = 0.8


def line_sets(snapshots: DataFrame) -> DataFrame:
    """``source_id, line_set``: distinct lines after the header of the newest valid payload."""
    chosen = fetch_log.materialize(payloads.latest_valid_fetch(snapshots).select("fetch_id", "source_id"))
    bodies = snapshots.filter(F.col("content").isNotNull()).select("fetch_id", "content")
    body = bodies.join(chosen, "fetch_id").dropDuplicates(["fetch_id"])
    all_lines = lines.split_lines(lines.decode_utf8(lines.strip_bom(F.col("content"))))
    data = F.array_distinct(F.slice(all_lines, 2, F.greatest(F.size(all_lines) - 1, F.lit(0))))
    return body.select("source_id", data.alias("line_set")).filter(F.size("line_set") > 0)


def minhash_bands(sets: DataFrame, n_bands: int = N_BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """``source_id, band, bucket``: one row per band of each source's MinHash signature.

    Each source's lines are exploded once and the signature is a set of
    ``min(xxhash64(seed, line))`` aggregates, combined map-side, so only the
    signature values of each source cross the shuffle.
    """
    lines_df = sets.select("source_id", F.explode("line_set").alias("_line"))
    mins = [F.min(F.xxhash64(F.lit(i), F.col("_line"))).alias(f"_h{i}") for i in range(n_bands * rows)]
    signatures = lines_df.groupBy("source_id").agg(*mins)
    bands = F.array(*[
        F.struct(F.lit(b).alias("band"),
                 F.xxhash64(F.lit(b), *[F.col(f"_h{b * rows + j}") for j in range(rows)]).alias("bucket"))
        for b in range(n_bands)])
    return (signatures.select("source_id", F.explode(bands).alias("_b"))
            .select("source_id", "_b.band", "_b.bucket"))


def near_duplicate_series(snapshots: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs of sources (source_a < source_b) whose line-set Jaccard similarity is at least ``min_similarity``."""
    sets = line_sets(snapshots)
    bands = minhash_bands(sets)
    a = bands.select(F.col("source_id").alias("source_a"), "band", "bucket")
    b = bands.select(F.col("source_id").alias("source_b"), "band", "bucket")
    candidates = (a.join(b, ["band", "bucket"]).filter(F.col("source_a") < F.col("source_b"))
                  .select("source_a", "source_b").distinct())
    left = sets.select(F.col("source_id").alias("source_a"), F.col("line_set").alias("_la"))
    right = sets.select(F.col("source_id").alias("source_b"), F.col("line_set").alias("_lb"))
    scored = candidates.join(left, "source_a").join(right, "source_b").select(
        "source_a", "source_b",
        (F.size(F.array_intersect("_la", "_lb")) / F.size(F.array_union("_la", "_lb"))).alias("similarity"))
    return scored.filter(F.col("similarity") >= min_similarity)
