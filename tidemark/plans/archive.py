"""A lossless archive of the fetch log that keeps every distinct payload once.

``payloads`` holds contents under their SHA-256 digest, and ``fetches`` one row
per fetch with that digest in place of the bytes. Each portion of the log is
archived under its own ``run_id``. It adds only what no other portion has, so
portions may come in any order and overlap, and a portion that was stopped or
archived before can be repeated. Payloads are written before the fetches that
name them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import fetch_log
from tidemark.plans import store
from tidemark.schemas import SNAPSHOTS

PAYLOADS_SCHEMA = "sha256 string, content binary, run_id long"


def _fetches_schema() -> str:
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in SNAPSHOTS if f.name != "content"]
    return ", ".join([*kept, "sha256 string", "run_id long"])


def payloads(spark: SparkSession, root: str) -> DataFrame:
    return store.read(spark, root, "payloads", PAYLOADS_SCHEMA)


def fetches(spark: SparkSession, root: str) -> DataFrame:
    return store.read(spark, root, "fetches", _fetches_schema())


def archive(spark: SparkSession, snapshots: DataFrame, root: str, run_id: int) -> None:
    """Add a portion of the fetch log to the archive below ``root``.

    Payloads are hashed where they are read. Which ones to write is decided on
    digests and fetch ids, and only those are read again.
    """
    columns = [c for c in SNAPSHOTS.names if c != "content"]
    rows = fetch_log.materialize(snapshots.select(*columns, F.sha2("content", 256).alias("sha256")).dropDuplicates(["fetch_id"]))
    others = payloads(spark, root).filter(F.col("run_id") != run_id).select("sha256")
    unseen = (rows.filter("sha256 is not null").groupBy("sha256").agg(F.min("fetch_id").alias("fetch_id"))
              .join(others, "sha256", "left_anti"))
    contents = fetch_log.one_row_per_fetch(snapshots.select("fetch_id", "content").join(unseen.select("fetch_id"), "fetch_id", "left_semi"))
    store.write(contents.join(unseen, "fetch_id").select("sha256", "content"), root, "payloads", run_id)
    known = fetches(spark, root).filter(F.col("run_id") != run_id).select("fetch_id")
    store.write(rows.join(known, "fetch_id", "left_anti"), root, "fetches", run_id)


def restore(spark: SparkSession, root: str) -> DataFrame:
    """The archived fetch log: one row per fetch with all its columns."""
    return fetches(spark, root).join(payloads(spark, root).drop("run_id"), "sha256", "left").select(*SNAPSHOTS.names)


def differences(restored: DataFrame, original: DataFrame) -> DataFrame:
    """Fetch ids whose rows are not equal in both logs; payloads are compared by digest."""
    def digest(rows: DataFrame, name: str) -> DataFrame:
        fields = [F.sha2("content", 256).alias("content") if c == "content" else F.col(c) for c in SNAPSHOTS.names]
        return rows.select("fetch_id", F.sha2(F.to_json(F.struct(*fields)), 256).alias(name)).dropDuplicates(["fetch_id"])

    both = digest(restored, "a").join(digest(original, "b"), "fetch_id", "full_outer")
    return both.filter(~F.col("a").eqNullSafe(F.col("b"))).select("fetch_id")


def contents(spark: SparkSession, root: str) -> DataFrame:
    """Per archived payload: digest and size of the bytes as they read back, and the fetches that got them."""
    used = (fetches(spark, root).filter("sha256 is not null").groupBy("sha256")
            .agg(F.count("*").alias("n_fetches"), F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at")))
    stored = payloads(spark, root).select("sha256", F.md5("content").alias("md5"), F.length("content").cast("long").alias("size"))
    return stored.join(used, "sha256").select("md5", "size", "n_fetches", "first_fetched_at", "last_fetched_at")


# Checking SQL (DuckDB, over a view named like the table).
ARCHIVE_SQL = """
SELECT md5(content) AS md5, octet_length(content)::BIGINT AS size, count(*)::BIGINT AS n_fetches,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM (SELECT DISTINCT ON (fetch_id) * FROM snapshots WHERE content IS NOT NULL) GROUP BY content"""
