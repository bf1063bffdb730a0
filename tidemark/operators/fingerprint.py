"""Payload fingerprints: plain MD5, multipart tags and tag verification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import digests
from tidemark.operators import fetch_log
from tidemark.operators import sql_fragments as _sql


def content_md5(snapshots: DataFrame) -> DataFrame:
    """MD5 and byte size of every fetched payload."""
    rows = snapshots.filter(F.col("content").isNotNull()).select(
        "fetch_id", digests.md5_hex(F.col("content")).alias("md5"),
        F.length("content").cast("long").alias("size"))
    return rows.dropDuplicates(["fetch_id"])


def multipart_etag(snapshots: DataFrame, part_size: int = digests.DEFAULT_PART_SIZE) -> DataFrame:
    """Multipart-upload tag and part count of every fetched payload."""
    content = F.col("content")
    rows = snapshots.filter(content.isNotNull()).select(
        "fetch_id", digests.multipart_etag(content, part_size).alias("multipart_etag"),
        digests.n_parts(content, part_size).alias("n_parts"))
    return rows.dropDuplicates(["fetch_id"])


def multipart_etag_of_parts(parts: DataFrame, key_cols: list[str]) -> DataFrame:
    """Size, part count and multipart tag of objects whose bytes are stored as one row per uploaded part.

    ``parts`` holds the key columns, ``part_number`` and ``content``. Each part
    is hashed where it is read, so an object may be larger than one value can
    hold. Repeated rows count once, an object with only an empty part has no
    parts, and one with a null part has neither size nor tag.
    """
    part = F.struct("part_number", F.md5("content").alias("md5"), F.length("content").cast("long").alias("size"))
    rows = parts.groupBy(*key_cols).agg(
        F.array_sort(F.collect_set(F.when(F.length("content") > 0, part))).alias("parts"),
        F.count_if(F.col("content").isNull()).alias("missing"))
    tag = F.concat(F.md5(F.unhex(F.array_join("parts.md5", ""))), F.lit("-"), F.size("parts").cast("string"))
    size = F.aggregate("parts.size", F.lit(0).cast("long"), lambda total, n: total + n)
    whole = F.col("missing") == 0
    return rows.select(*key_cols, F.when(whole, size).alias("size"), F.size("parts").alias("n_parts"),
                       F.when(whole, tag).alias("multipart_etag"))


def stored_tags(stored_objects: DataFrame) -> DataFrame:
    """``bucket, object_key, etag, tag`` with the tag unquoted."""
    return stored_objects.select("bucket", "object_key", "etag", digests.unquote(F.col("etag")).alias("tag"))


def verify_etags(snapshots: DataFrame, stored_objects: DataFrame,
                 part_size: int = digests.DEFAULT_PART_SIZE) -> DataFrame:
    """Test each fetched payload against the stored object's tag for its key."""
    rows = fetch_log.fetches(snapshots, part_size, with_keys=True).filter(~F.col("failed"))
    joined = rows.join(stored_tags(stored_objects), ["bucket", "object_key"], "inner")
    tag = F.col("tag")
    return joined.select("fetch_id", "object_key", digests.tag_kind(tag).alias("etag_kind"),
                         digests.tag_differs(tag, F.col("md5"), F.col("multipart_etag")).alias("differs"))


# Checking SQL (DuckDB, over views named like the tables) stating what each query returns.
CONTENT_MD5_SQL = """
SELECT DISTINCT fetch_id, md5(content) AS md5, octet_length(content)::BIGINT AS size
FROM snapshots WHERE content IS NOT NULL"""

MULTIPART_ETAG_SQL = f"""
SELECT DISTINCT fetch_id, {_sql.multipart()} AS multipart_etag, ceil(octet_length(content) / 8388608)::INT AS n_parts
FROM snapshots WHERE content IS NOT NULL"""

PART_ROW_ETAGS_SQL = f"""
SELECT DISTINCT fetch_id, octet_length(content)::BIGINT AS size, ceil(octet_length(content) / 1024)::INT AS n_parts,
       {_sql.multipart(part_size=1024)} AS multipart_etag
FROM snapshots WHERE content IS NOT NULL"""

VERIFY_ETAGS_SQL = f"""
WITH {_sql.FETCHES_CTE}
SELECT f.fetch_id, f.object_key,
       CASE WHEN contains(s.tag, '-') THEN 'multipart' ELSE 'md5' END AS etag_kind,
       CASE WHEN contains(s.tag, '-') THEN s.tag <> f.multipart_etag ELSE s.tag <> f.md5 END AS differs
FROM fetches f JOIN (SELECT bucket, object_key, {_sql.unquote('etag')} AS tag FROM stored_objects) s
  USING (bucket, object_key)
WHERE NOT f.failed"""
