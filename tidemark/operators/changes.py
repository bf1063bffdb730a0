"""Change detection against the store and revision planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import digests
from tidemark.operators import fetch_log, fingerprint, ranking
from tidemark.operators import sql_fragments as _sql

IMPORT_BATCH_SIZE = 100


def classify(fetch_rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add ``status`` and ``has_changes`` to keyed, fingerprinted fetches.

    ``manifest`` holds ``bucket, object_key, tag`` (unquoted) of stored
    objects. A fetch with null content is ``failed``; a key missing from the
    manifest is ``new``; a tag that disagrees with the digest of its form is
    ``modified``; otherwise ``unchanged``. Stored keys that no fetch points to
    are not reported.
    """
    joined = fetch_rows.join(manifest.select("bucket", "object_key", "tag"), ["bucket", "object_key"], "left")
    tag = F.col("tag")
    status = (F.when(F.col("failed"), F.lit("failed"))
              .when(tag.isNull(), F.lit("new"))
              .when(digests.tag_differs(tag, F.col("md5"), F.col("multipart_etag")), F.lit("modified"))
              .otherwise(F.lit("unchanged")))
    return (joined.withColumn("status", status)
            .withColumn("has_changes", F.col("status").isin("new", "modified"))
            .drop("tag"))


def fetch_status(snapshots: DataFrame, stored_objects: DataFrame,
                 part_size: int = digests.DEFAULT_PART_SIZE) -> DataFrame:
    """Every fetch keyed, fingerprinted and classified against ``stored_objects``."""
    rows = fetch_log.fetches(snapshots, part_size, with_keys=True)
    return classify(rows, fingerprint.stored_tags(stored_objects))


def detect_changes(snapshots: DataFrame, stored_objects: DataFrame,
                   part_size: int = digests.DEFAULT_PART_SIZE) -> DataFrame:
    """Classify every fetch as failed, new, modified or unchanged."""
    return fetch_status(snapshots, stored_objects, part_size).select(
        "fetch_id", "dataset_name", "object_key", "md5", "status", "has_changes")


def latest_status(snapshots: DataFrame, stored_objects: DataFrame,
                  part_size: int = digests.DEFAULT_PART_SIZE) -> DataFrame:
    """Each source's latest fetch with its status.

    Every fetch is hashed where it is read, so that no payload is shuffled to
    pick the latest. A digest log in place of the snapshots avoids the hashing.
    """
    rows = fetch_log.latest_fetch_per_source(fetch_log.fetches(snapshots, part_size, with_keys=True))
    return classify(rows, fingerprint.stored_tags(stored_objects))


def summarize(status_rows: DataFrame) -> DataFrame:
    """Per dataset: assets, changed and failed fetches, and whether a revision is needed."""
    return (status_rows.groupBy("dataset_name")
            .agg(F.count("*").alias("n_assets"),
                 F.count_if(F.col("has_changes")).alias("n_changed"),
                 F.count_if(F.col("status") == "failed").alias("n_failed"))
            .withColumn("needs_revision", (F.col("n_changed") > 0) & (F.col("n_failed") == 0)))


def change_summary(snapshots: DataFrame, stored_objects: DataFrame,
                   part_size: int = digests.DEFAULT_PART_SIZE) -> DataFrame:
    """Per dataset, counts over each source's latest fetch and whether a revision is needed."""
    return summarize(latest_status(snapshots, stored_objects, part_size))


def revision_assets_of(status_rows: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """All assets of the datasets that need a revision; none of the others."""
    summary = summary if summary is not None else summarize(status_rows)
    needing = summary.filter(F.col("needs_revision")).select("dataset_name")
    return status_rows.join(needing, "dataset_name", "left_semi")


def select_revision_assets(snapshots: DataFrame, stored_objects: DataFrame,
                           part_size: int = digests.DEFAULT_PART_SIZE) -> DataFrame:
    """Full asset list of each dataset needing a revision."""
    return revision_assets_of(latest_status(snapshots, stored_objects, part_size)).select(
        "dataset_name", "source_id", "bucket", "object_key", "md5", "status")


def batch_numbers(assets: DataFrame, size: int = IMPORT_BATCH_SIZE, group: str = "dataset_name") -> DataFrame:
    """Number consecutive import batches of at most ``size`` assets per group.

    Assets are ordered by object key (binary order), then source id; ranks
    come from :func:`ranking.rank_within`, so a huge dataset is numbered by
    many tasks. ``total_jobs`` is the batch count of the group.
    """
    ranked = ranking.rank_within(assets, [group], [F.col("object_key"), F.col("source_id")], size_col="_n_assets")
    return (ranked.withColumn("job_num", (F.floor((F.col("rank") - 1) / size) + 1).cast("int"))
            .withColumn("total_jobs", F.ceil(F.col("_n_assets") / F.lit(size)).cast("int"))
            .drop("_n_assets"))


def batch_assets(snapshots: DataFrame, stored_objects: DataFrame, size: int = IMPORT_BATCH_SIZE,
                 part_size: int = digests.DEFAULT_PART_SIZE) -> DataFrame:
    """Import batches of each revision's asset list."""
    assets = select_revision_assets(snapshots, stored_objects, part_size)
    return batch_numbers(assets, size).select("dataset_name", "source_id", "object_key", "job_num", "total_jobs")


# Checking SQL (DuckDB, over views named like the tables) stating what each query returns.
DETECT_CHANGES_SQL = f"""
WITH {_sql.STATUS_CTE}
SELECT fetch_id, dataset_name, object_key, md5, status, status IN ('new', 'modified') AS has_changes FROM status"""

CHANGE_SUMMARY_SQL = f"""
WITH {_sql.LATEST_STATUS_CTE}
SELECT dataset_name, n_assets, n_changed, n_failed, n_changed > 0 AND n_failed = 0 AS needs_revision FROM summary"""

SELECT_REVISION_ASSETS_SQL = f"""
WITH {_sql.LATEST_STATUS_CTE}
SELECT l.dataset_name, l.source_id, l.bucket, l.object_key, l.md5, l.status
FROM latest l JOIN summary s USING (dataset_name) WHERE s.n_changed > 0 AND s.n_failed = 0"""

BATCH_ASSETS_SQL = f"""
WITH {_sql.LATEST_STATUS_CTE},
assets AS (
    SELECT l.dataset_name, l.source_id, l.object_key,
           row_number() OVER (PARTITION BY l.dataset_name ORDER BY l.object_key COLLATE "C", l.source_id) AS rnk,
           count(*) OVER (PARTITION BY l.dataset_name) AS n
    FROM latest l JOIN summary s USING (dataset_name) WHERE s.n_changed > 0 AND s.n_failed = 0)
SELECT dataset_name, source_id, object_key, ((rnk - 1) // 100 + 1)::INT AS job_num, ceil(n / 100)::INT AS total_jobs
FROM assets"""
