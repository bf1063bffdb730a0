"""Published revision history: manifests, diffs, audits and store reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import calendar, digests, keys
from tidemark.operators import fetch_log
from tidemark.operators import sql_fragments as _sql
from tidemark.operators.imports import IMPORT_STATUS_CTE

COMMENT_PREFIX = "Revision Updates v"
COMMENT_PATTERN = r"^Revision Updates v(\d{4}-\d{2}-\d{2})\z"


def revision_order(prefix: str = ""):
    return [F.col(prefix + "created_at"), F.col(prefix + "revision_id")]


def newest_finalized(revisions: DataFrame) -> DataFrame:
    """Each dataset's newest finalized revision (created_at, then revision_id)."""
    return fetch_log.latest_by(revisions.filter(F.col("finalized")), ["dataset_name"], revision_order())


def manifest_with_revision(revisions: DataFrame, revision_assets: DataFrame) -> DataFrame:
    """Assets of each dataset's newest finalized revision, with the revision's creation time."""
    newest = newest_finalized(revisions).select("revision_id", "dataset_name",
                                                F.col("created_at").alias("revision_created_at"))
    return revision_assets.join(newest, "revision_id").select(
        "asset_id", "dataset_name", "revision_id", "bucket", "object_key", "etag", "revision_created_at")


def current_manifest(revisions: DataFrame, revision_assets: DataFrame) -> DataFrame:
    """Published assets and tags of each dataset's newest finalized revision; no payload is read."""
    return manifest_with_revision(revisions, revision_assets).drop("revision_created_at")


def latest_revision(data_sets: DataFrame, revisions: DataFrame) -> DataFrame:
    """Each dataset's newest revision, finalized or not; no revision is not ok."""
    newest = fetch_log.latest_by(revisions, ["dataset_name"], revision_order()).select(
        "dataset_name", "revision_id", "finalized")
    return (data_sets.select("dataset_name").join(newest, "dataset_name", "left")
            .withColumn("ok", F.coalesce(F.col("finalized"), F.lit(False))))


def finalized_pairs(revisions: DataFrame) -> DataFrame:
    """Each finalized revision with the dataset's previous finalized revision (null for the first)."""
    w = Window.partitionBy("dataset_name").orderBy(*revision_order())
    return (revisions.filter(F.col("finalized"))
            .select("revision_id", "dataset_name", "created_at")
            .withColumn("prev_revision_id", F.lag("revision_id").over(w)))


def revision_diff(revisions: DataFrame, revision_assets: DataFrame) -> DataFrame:
    """Assets added, removed or changed since the dataset's previous finalized revision."""
    pairs = finalized_pairs(revisions).filter(F.col("prev_revision_id").isNotNull()).select(
        "revision_id", "prev_revision_id", "dataset_name")
    content = revision_assets.groupBy("revision_id", "bucket", "object_key").agg(F.min("etag").alias("etag"))
    cur = pairs.join(content, "revision_id")
    prev = pairs.join(content.withColumnRenamed("revision_id", "prev_revision_id")
                      .withColumnRenamed("etag", "prev_etag"), "prev_revision_id")
    both = cur.join(prev, ["revision_id", "prev_revision_id", "dataset_name", "bucket", "object_key"], "full_outer")
    change = (F.when(F.col("prev_etag").isNull(), F.lit("added"))
              .when(F.col("etag").isNull(), F.lit("removed"))
              .when(F.col("etag") != F.col("prev_etag"), F.lit("changed")))
    return (both.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("revision_id", "prev_revision_id", "dataset_name", "bucket", "object_key", "change"))


def revision_history_summary(revisions: DataFrame, revision_assets: DataFrame) -> DataFrame:
    """Per dataset: revision counts, first and last creation, last finalized revision and its size."""
    last_final = F.max_by(F.when(F.col("finalized"), F.col("revision_id")),
                          F.when(F.col("finalized"), F.struct(*revision_order())))
    summary = revisions.groupBy("dataset_name").agg(
        F.count("*").alias("n_revisions"),
        F.count_if(F.col("finalized")).alias("n_finalized"),
        F.count_if(~F.col("finalized")).alias("n_unfinalized"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
        last_final.alias("last_finalized_id"))
    sizes = (revision_assets.join(summary.select(F.col("last_finalized_id").alias("revision_id")), "revision_id", "left_semi")
             .groupBy(F.col("revision_id").alias("last_finalized_id")).agg(F.count("*").alias("_n")))
    n_assets = F.when(F.col("last_finalized_id").isNotNull(), F.coalesce(F.col("_n"), F.lit(0)))
    return (summary.join(sizes, "last_finalized_id", "left")
            .select("dataset_name", "n_revisions", "n_finalized", "n_unfinalized", "first_created_at",
                    "last_created_at", "last_finalized_id", n_assets.cast("long").alias("n_assets_last")))


def stuck_revisions(revisions: DataFrame, import_state: DataFrame, as_of) -> DataFrame:
    """Unfinalized revisions newer than every finalized one of their dataset and older than a day.

    ``import_state`` holds ``revision_id, state`` (see :func:`imports.import_status`).
    """
    as_of = F.lit(as_of).cast("timestamp")
    last_final = (revisions.filter(F.col("finalized")).groupBy("dataset_name")
                  .agg(F.max(F.struct(*revision_order())).alias("_last")))
    candidates = (revisions.filter(~F.col("finalized") & (F.col("created_at") <= as_of - F.expr("INTERVAL 1 DAY")))
                  .join(last_final, "dataset_name", "left")
                  .filter(F.col("_last").isNull() | (F.struct(*revision_order()) > F.col("_last"))))
    return (candidates.join(import_state.select("revision_id", F.col("state").alias("import_state")), "revision_id", "left")
            .select("revision_id", "dataset_name", "created_at", "import_state",
                    calendar.days_between(F.col("created_at"), as_of).alias("age_days")))


def redundant_revisions(revisions: DataFrame, revision_assets: DataFrame) -> DataFrame:
    """Finalized revisions whose content equals the previous finalized revision's.

    Content is the multiset of (bucket, object_key, unquoted tag). The
    comparison is a join of per-element counts, so no revision's asset list is
    gathered into one row.
    """
    pairs = finalized_pairs(revisions).filter(F.col("prev_revision_id").isNotNull()).select(
        "revision_id", "prev_revision_id", "dataset_name")
    elems = (revision_assets.select("revision_id", "bucket", "object_key", digests.unquote(F.col("etag")).alias("tag"))
             .groupBy("revision_id", "bucket", "object_key", "tag").agg(F.count("*").alias("n")))
    cur = pairs.select("revision_id", "prev_revision_id").join(elems, "revision_id")
    prev = pairs.select("revision_id", "prev_revision_id").join(
        elems.withColumnRenamed("revision_id", "prev_revision_id").withColumnRenamed("n", "prev_n"), "prev_revision_id")
    both = cur.join(prev, ["revision_id", "prev_revision_id", "bucket", "object_key", "tag"], "full_outer")
    differing = both.filter(~F.col("n").eqNullSafe(F.col("prev_n"))).select("revision_id").distinct()
    sizes = revision_assets.groupBy("revision_id").agg(F.count("*").alias("_n"))
    return (pairs.join(differing, "revision_id", "left_anti").join(sizes, "revision_id", "left")
            .select("revision_id", "prev_revision_id", "dataset_name",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_assets")))


def comment_date_mismatch(revisions: DataFrame) -> DataFrame:
    """Revision comments that are malformed or dated other than the revision's creation date."""
    text = F.regexp_extract(F.col("comment"), COMMENT_PATTERN, 1)
    comment_date = F.when(F.col("comment").rlike(COMMENT_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
    created = calendar.utc_date(F.col("created_at"))
    rows = revisions.select("revision_id", "comment", comment_date.alias("comment_date"), created.alias("created_date"))
    issue = (F.when(F.col("comment_date").isNull(), F.lit("malformed"))
             .when(F.col("comment_date") < F.col("created_date"), F.lit("stale_date"))
             .when(F.col("comment_date") > F.col("created_date"), F.lit("future_date")))
    return rows.withColumn("issue", issue).filter(F.col("issue").isNotNull())


def orphan_objects(stored_objects: DataFrame, asset_sources: DataFrame, revisions: DataFrame,
                   revision_assets: DataFrame) -> DataFrame:
    """Stored objects that no source writes and no newest finalized revision lists."""
    source_keys = keys.with_object_key(asset_sources).select("bucket", "object_key")
    published = current_manifest(revisions, revision_assets).select("bucket", "object_key")
    return (stored_objects.join(source_keys, ["bucket", "object_key"], "left_anti")
            .join(published, ["bucket", "object_key"], "left_anti")
            .select("object_key", "bucket", "size", "last_modified"))


def missing_objects(revisions: DataFrame, revision_assets: DataFrame, stored_objects: DataFrame) -> DataFrame:
    """Assets of newest finalized revisions whose object is gone from the store."""
    return (current_manifest(revisions, revision_assets)
            .join(stored_objects.select("bucket", "object_key"), ["bucket", "object_key"], "left_anti")
            .select("asset_id", "dataset_name", "revision_id", "bucket", "object_key"))


def manifest_drift(revisions: DataFrame, revision_assets: DataFrame, stored_objects: DataFrame) -> DataFrame:
    """Published assets whose stored object carries a different tag."""
    stored = stored_objects.select("bucket", "object_key", F.col("etag").alias("stored_etag"), "last_modified")
    joined = manifest_with_revision(revisions, revision_assets).join(stored, ["bucket", "object_key"])
    return (joined.filter(digests.unquote(F.col("etag")) != digests.unquote(F.col("stored_etag")))
            .select("asset_id", "dataset_name", "object_key", F.col("etag").alias("manifest_etag"), "stored_etag",
                    (F.col("last_modified") > F.col("revision_created_at")).alias("store_newer")))


def publish_latency(revisions: DataFrame, revision_assets: DataFrame, snapshots: DataFrame,
                    part_size: int = digests.DEFAULT_PART_SIZE) -> DataFrame:
    """Hours from a published asset's first fetch to the creation of its finalized revision.

    A fetch matches an asset when bucket, key and tag agree; the tag may be
    either the plain or the multipart digest. Fetch times are reduced to the
    first sighting per (bucket, key, digest) before the join, so the join is
    on equal keys only.
    """
    rows = fetch_log.fetches(snapshots, part_size, with_keys=True).filter(~F.col("failed"))
    sightings = (rows.select("bucket", "object_key", "fetched_at",
                             F.explode(F.array_distinct(F.array("md5", "multipart_etag"))).alias("tag"))
                 .groupBy("bucket", "object_key", "tag").agg(F.min("fetched_at").alias("first_seen_at")))
    assets = (revision_assets.select("asset_id", "revision_id", "bucket", "object_key",
                                     digests.unquote(F.col("etag")).alias("tag"))
              .join(revisions.filter(F.col("finalized")).select("revision_id", "created_at"), "revision_id"))
    matched = assets.join(sightings, ["bucket", "object_key", "tag"])
    return matched.select("asset_id", "revision_id", "first_seen_at",
                          (calendar.seconds_between(F.col("first_seen_at"), F.col("created_at")) / 3600.0)
                          .alias("latency_hours"))


# Checking SQL (DuckDB, over views named like the tables) stating what each query returns.
NEWEST_FINALIZED_CTE = """newest AS (
    SELECT * FROM revisions WHERE finalized
    QUALIFY row_number() OVER (PARTITION BY dataset_name ORDER BY created_at DESC, revision_id DESC) = 1),
manifest AS (
    SELECT a.asset_id, n.dataset_name, n.revision_id, a.bucket, a.object_key, a.etag, n.created_at AS revision_created_at
    FROM revision_assets a JOIN newest n USING (revision_id))"""

FINALIZED_PAIRS_CTE = """pairs AS (
    SELECT * FROM (
        SELECT revision_id, dataset_name,
               lag(revision_id) OVER (PARTITION BY dataset_name ORDER BY created_at, revision_id) AS prev_revision_id
        FROM revisions WHERE finalized)
    WHERE prev_revision_id IS NOT NULL)"""

CURRENT_MANIFEST_SQL = f"""
WITH {NEWEST_FINALIZED_CTE}
SELECT asset_id, dataset_name, revision_id, bucket, object_key, etag FROM manifest"""

LATEST_REVISION_SQL = """
WITH newest AS (
    SELECT dataset_name, revision_id, finalized FROM revisions
    QUALIFY row_number() OVER (PARTITION BY dataset_name ORDER BY created_at DESC, revision_id DESC) = 1)
SELECT d.dataset_name, n.revision_id, n.finalized, coalesce(n.finalized, false) AS ok
FROM data_sets d LEFT JOIN newest n USING (dataset_name)"""

REVISION_DIFF_SQL = f"""
WITH {FINALIZED_PAIRS_CTE},
content AS (SELECT revision_id, bucket, object_key, min(etag) AS etag FROM revision_assets GROUP BY ALL),
cur AS (SELECT p.revision_id, p.prev_revision_id, p.dataset_name, c.bucket, c.object_key, c.etag
        FROM pairs p JOIN content c USING (revision_id)),
old AS (SELECT p.revision_id, p.prev_revision_id, p.dataset_name, c.bucket, c.object_key, c.etag
        FROM pairs p JOIN content c ON c.revision_id = p.prev_revision_id)
SELECT coalesce(cur.revision_id, old.revision_id) AS revision_id,
       coalesce(cur.prev_revision_id, old.prev_revision_id) AS prev_revision_id,
       coalesce(cur.dataset_name, old.dataset_name) AS dataset_name,
       coalesce(cur.bucket, old.bucket) AS bucket, coalesce(cur.object_key, old.object_key) AS object_key,
       CASE WHEN old.etag IS NULL THEN 'added' WHEN cur.etag IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM cur FULL JOIN old
  ON cur.revision_id = old.revision_id AND cur.bucket = old.bucket AND cur.object_key = old.object_key
WHERE old.etag IS NULL OR cur.etag IS NULL OR cur.etag <> old.etag"""

REVISION_HISTORY_SUMMARY_SQL = """
WITH last_final AS (
    SELECT dataset_name, revision_id AS last_finalized_id FROM revisions WHERE finalized
    QUALIFY row_number() OVER (PARTITION BY dataset_name ORDER BY created_at DESC, revision_id DESC) = 1),
s AS (
    SELECT dataset_name, count(*)::BIGINT AS n_revisions, count(*) FILTER (WHERE finalized)::BIGINT AS n_finalized,
           count(*) FILTER (WHERE NOT finalized)::BIGINT AS n_unfinalized, min(created_at) AS first_created_at,
           max(created_at) AS last_created_at
    FROM revisions GROUP BY dataset_name)
SELECT s.*, l.last_finalized_id,
       CASE WHEN l.last_finalized_id IS NOT NULL
            THEN (SELECT count(*) FROM revision_assets a WHERE a.revision_id = l.last_finalized_id) END::BIGINT
       AS n_assets_last
FROM s LEFT JOIN last_final l USING (dataset_name)"""


def stuck_revisions_sql(as_of_literal: str) -> str:
    """Checking SQL of :func:`stuck_revisions` at a timestamp literal such as ``2027-02-01 00:00:00+00``."""
    return f"""
WITH {IMPORT_STATUS_CTE},
last_final AS (
    SELECT dataset_name, created_at AS lf_at, revision_id AS lf_id FROM revisions WHERE finalized
    QUALIFY row_number() OVER (PARTITION BY dataset_name ORDER BY created_at DESC, revision_id DESC) = 1)
SELECT r.revision_id, r.dataset_name, r.created_at, s.state AS import_state,
       (epoch_us(TIMESTAMPTZ '{as_of_literal}') - epoch_us(r.created_at)) / 86400000000.0 AS age_days
FROM revisions r LEFT JOIN last_final l USING (dataset_name) LEFT JOIN import_state s USING (revision_id)
WHERE NOT r.finalized AND r.created_at <= TIMESTAMPTZ '{as_of_literal}' - INTERVAL 1 DAY
  AND (l.lf_at IS NULL OR r.created_at > l.lf_at OR (r.created_at = l.lf_at AND r.revision_id > l.lf_id))"""


REDUNDANT_REVISIONS_SQL = f"""
WITH {FINALIZED_PAIRS_CTE},
e AS (SELECT revision_id, bucket, object_key, {_sql.unquote('etag')} AS tag, count(*) AS n
      FROM revision_assets GROUP BY ALL),
cur AS (SELECT p.revision_id, e.bucket, e.object_key, e.tag, e.n FROM pairs p JOIN e USING (revision_id)),
old AS (SELECT p.revision_id, e.bucket, e.object_key, e.tag, e.n FROM pairs p JOIN e ON e.revision_id = p.prev_revision_id),
diff AS (SELECT DISTINCT coalesce(cur.revision_id, old.revision_id) AS revision_id
         FROM cur FULL JOIN old ON cur.revision_id = old.revision_id AND cur.bucket = old.bucket
              AND cur.object_key = old.object_key AND cur.tag = old.tag
         WHERE cur.n IS DISTINCT FROM old.n)
SELECT p.revision_id, p.prev_revision_id, p.dataset_name,
       (SELECT count(*) FROM revision_assets a WHERE a.revision_id = p.revision_id)::BIGINT AS n_assets
FROM pairs p WHERE p.revision_id NOT IN (SELECT revision_id FROM diff)"""

COMMENT_DATE_MISMATCH_SQL = r"""
WITH c AS (
    SELECT revision_id, comment,
           CASE WHEN regexp_full_match(comment, 'Revision Updates v\d{4}-\d{2}-\d{2}')
                THEN try_strptime(substr(comment, 19), '%Y-%m-%d')::DATE END AS comment_date,
           (created_at AT TIME ZONE 'UTC')::DATE AS created_date
    FROM revisions)
SELECT revision_id, comment, comment_date, created_date,
       CASE WHEN comment_date IS NULL THEN 'malformed' WHEN comment_date < created_date THEN 'stale_date'
            ELSE 'future_date' END AS issue
FROM c WHERE comment_date IS NULL OR comment_date <> created_date"""

ORPHAN_OBJECTS_SQL = f"""
WITH {NEWEST_FINALIZED_CTE}
SELECT o.object_key, o.bucket, o.size, o.last_modified FROM stored_objects o
WHERE NOT EXISTS (SELECT 1 FROM asset_sources s WHERE s.bucket = o.bucket AND {_sql.object_key('s.dataset_name', 's.asset_name')} = o.object_key)
  AND NOT EXISTS (SELECT 1 FROM manifest m WHERE m.bucket = o.bucket AND m.object_key = o.object_key)"""

MISSING_OBJECTS_SQL = f"""
WITH {NEWEST_FINALIZED_CTE}
SELECT asset_id, dataset_name, revision_id, bucket, object_key FROM manifest m
WHERE NOT EXISTS (SELECT 1 FROM stored_objects o WHERE o.bucket = m.bucket AND o.object_key = m.object_key)"""

MANIFEST_DRIFT_SQL = f"""
WITH {NEWEST_FINALIZED_CTE}
SELECT m.asset_id, m.dataset_name, m.object_key, m.etag AS manifest_etag, o.etag AS stored_etag,
       o.last_modified > m.revision_created_at AS store_newer
FROM manifest m JOIN stored_objects o USING (bucket, object_key)
WHERE {_sql.unquote('m.etag')} <> {_sql.unquote('o.etag')}"""

PUBLISH_LATENCY_SQL = f"""
WITH {_sql.FETCHES_CTE},
seen AS (
    SELECT bucket, object_key, tag, min(fetched_at) AS first_seen_at FROM (
        SELECT bucket, object_key, fetched_at, md5 AS tag FROM fetches WHERE NOT failed
        UNION ALL SELECT bucket, object_key, fetched_at, multipart_etag FROM fetches WHERE NOT failed)
    GROUP BY ALL),
assets AS (
    SELECT a.asset_id, a.revision_id, a.bucket, a.object_key, {_sql.unquote('a.etag')} AS tag, r.created_at
    FROM revision_assets a JOIN revisions r USING (revision_id) WHERE r.finalized)
SELECT asset_id, revision_id, first_seen_at,
       (epoch_us(created_at) - epoch_us(first_seen_at)) / 3600000000.0 AS latency_hours
FROM assets JOIN seen USING (bucket, object_key, tag)"""
