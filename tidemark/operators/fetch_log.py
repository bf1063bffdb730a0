"""Shared views of the fetch log (the ``snapshots`` table).

A fetch may land twice; copies are equal in every column, so one row per
``fetch_id`` is kept. Payload digests are computed before any shuffle and the
``content`` column is dropped, so only fixed-size metadata moves between
executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import digests, keys
from tidemark.operators import sql_fragments as _sql
from tidemark.session import fresh_dir

FETCH_COLUMNS = ["fetch_id", "source_id", "dataset_name", "asset_name", "bucket", "url",
                 "fetched_at", "landed_at", "attempts", "http_status", "error"]


def fetch_order(prefix: str = "") -> list[Column]:
    """Order of a source's fetches: by fetch time, then fetch id."""
    return [F.col(prefix + "fetched_at"), F.col(prefix + "fetch_id")]


DIGEST_COLUMNS = FETCH_COLUMNS + ["failed", "md5", "size", "multipart_etag", "object_name", "object_key"]


def is_digest_log(df: DataFrame) -> bool:
    """Whether ``df`` is a fetch digest log (see :func:`digest_log`) rather than raw snapshots."""
    return "content" not in df.columns and "md5" in df.columns


def digest_log(snapshots: DataFrame, part_size: int = digests.DEFAULT_PART_SIZE) -> DataFrame:
    """One row per fetch with its digests and storage key, and no payload.

    Written once per landing, it lets every metadata report (health,
    freshness, cadence, change detection at ``part_size``) run without
    reading a payload byte. :func:`fetches` accepts it in place of the raw
    snapshots. The part size is kept in the metadata of ``multipart_etag``.
    """
    tag = F.col("multipart_etag").alias("multipart_etag", metadata={"part_size": part_size})
    return fetches(snapshots, part_size, with_keys=True).select(
        *[tag if c == "multipart_etag" else c for c in DIGEST_COLUMNS])


def fetches(snapshots: DataFrame, part_size: int | None = None, with_keys: bool = False) -> DataFrame:
    """One row per fetch with ``failed``, ``md5``, ``size`` and optionally the multipart tag.

    Digests are null for failed fetches (null content). ``snapshots`` may
    also be a digest log, which is already one row per fetch and must have
    been written with the same part size.
    """
    if is_digest_log(snapshots):
        written = snapshots.schema["multipart_etag"].metadata.get("part_size", part_size)
        if part_size is not None and written != part_size:
            raise ValueError(f"the digest log holds tags of {written}-byte parts, not {part_size}")
        return snapshots
    md5 = digests.md5_hex(F.col("content"))
    cols = [F.col(c) for c in FETCH_COLUMNS] + [
        F.col("content").isNull().alias("failed"),
        md5.alias("md5"),
        F.length("content").cast("long").alias("size"),
    ]
    if part_size is not None:
        cols.append(digests.multipart_etag(F.col("content"), part_size, md5).alias("multipart_etag"))
    out = snapshots.select(*cols)
    if with_keys:
        out = keys.with_object_key(out)
    return out.dropDuplicates(["fetch_id"])


def latest_by(df: DataFrame, partition: list[str], order: list[Column]) -> DataFrame:
    """The row with the greatest ``order`` per ``partition`` (planned as a window group limit)."""
    w = Window.partitionBy(*partition).orderBy(*[c.desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def earliest_by(df: DataFrame, partition: list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_fetch_per_source(fetch_rows: DataFrame) -> DataFrame:
    """Each source's latest fetch by fetched_at, then fetch_id (failed fetches included)."""
    return latest_by(fetch_rows, ["source_id"], fetch_order())


def change_points(fetch_rows: DataFrame) -> DataFrame:
    """Successful fetches with ``changed``: bytes differ from the source's previous success.

    A source's first success counts as a change. Bytes are compared by MD5
    and length. ``prev_fetch_id`` names the previous success.
    """
    ok = fetch_rows.filter(~F.col("failed"))
    w = Window.partitionBy("source_id").orderBy(*fetch_order())
    return (ok.withColumn("prev_fetch_id", F.lag("fetch_id").over(w))
            .withColumn("_prev_md5", F.lag("md5").over(w))
            .withColumn("_prev_size", F.lag("size").over(w))
            .withColumn("changed", F.col("prev_fetch_id").isNull()
                        | (F.col("_prev_md5") != F.col("md5")) | (F.col("_prev_size") != F.col("size")))
            .drop("_prev_md5", "_prev_size"))


def materialize(df: DataFrame) -> DataFrame:
    """Compute an intermediate table once and cut its lineage.

    Used for narrow tables that a plan reads several times, where the plan
    would otherwise parse every payload once per use. The rows are written to
    the session's shared folder and read back from there, so they survive the
    loss of an executor.
    """
    path = fresh_dir(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_row_per_fetch(rows: DataFrame) -> DataFrame:
    """Keep one row per ``fetch_id`` without shuffling the payloads of fetches that landed once.

    Repeated fetch ids are found from the id column alone; only the rows of
    those fetches are brought together to drop their copies, while every
    other row passes through an anti-join against the (small) set of
    repeated ids.
    """
    repeated = (rows.select("fetch_id").groupBy("fetch_id").agg(F.count("*").alias("_n"))
                .filter(F.col("_n") > 1).select("fetch_id"))
    single = rows.join(repeated, "fetch_id", "left_anti")
    copies = rows.join(repeated, "fetch_id", "left_semi").dropDuplicates(["fetch_id"])
    return single.unionByName(copies)


def dedup_snapshots(snapshots: DataFrame) -> DataFrame:
    """The fetch log with repeated deliveries removed, all columns kept."""
    return one_row_per_fetch(snapshots)


# Checking SQL (DuckDB, over views named like the tables) stating what the digest log holds.
DIGEST_LOG_SQL = f"""
WITH {_sql.FETCHES_CTE}
SELECT f.fetch_id, f.source_id, f.dataset_name, f.asset_name, f.bucket, f.url, f.fetched_at, f.landed_at, f.attempts,
       f.http_status, f.error, f.failed, f.md5, f.size, f.multipart_etag,
       {_sql.object_name('f.dataset_name', 'f.asset_name')} AS object_name, f.object_key
FROM fetches f"""
