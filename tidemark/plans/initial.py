"""First publication of datasets that have never had a revision.

Each publishable dataset (valid settings, every source with a payload to
publish, no two sources on one key) gets one finalized revision holding all
its assets: each source's newest successful payload up to ``as_of``, written
to the store like any run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import keys
from tidemark.operators import changes, fetch_log, revisions as revs
from tidemark.plans import refresh, store


def publish_initial(spark: SparkSession, report: DataFrame, asset_sources: DataFrame, snapshots: DataFrame,
                    data_sets: DataFrame, root: str, as_of, run_id: int) -> DataFrame:
    """Commit the first revision of every publishable dataset; returns the newest revision per dataset."""
    publishable = report.filter(F.col("publishable")).select("dataset_name")
    sources = keys.with_object_key(asset_sources.join(publishable, "dataset_name", "left_semi")).select(
        "source_id", "dataset_name", "bucket", "object_key")
    as_of_col = F.lit(as_of).cast("timestamp")
    ok = fetch_log.fetches(snapshots.filter(F.col("fetched_at") <= as_of_col)).filter(~F.col("failed"))
    newest = fetch_log.latest_fetch_per_source(ok).select("source_id", "fetch_id", "fetched_at", "md5", "size")
    assets = sources.join(newest, "source_id")
    payloads = snapshots.select("fetch_id", "content").join(assets.select("fetch_id"), "fetch_id", "left_semi")
    objects = (payloads.dropDuplicates(["fetch_id"]).join(assets, "fetch_id")
               .select("bucket", "object_key", "dataset_name", "fetch_id", "fetched_at", "md5", "size", "content",
                       F.lit(run_id).cast("long").alias("run_id")))
    store.write(objects, root, "objects", run_id)
    batched = changes.batch_numbers(assets)
    rid = refresh.revision_id(F.col("dataset_name"), F.lit(run_id))
    store.write(batched.select("dataset_name", rid.alias("revision_id"), "source_id", "bucket", "object_key",
                               F.concat(F.lit('"'), F.col("md5"), F.lit('"')).alias("etag"), "size", "job_num",
                               "total_jobs", F.lit(run_id).cast("long").alias("object_run_id"),
                               F.lit(run_id).cast("long").alias("run_id")), root, "revision_assets", run_id)
    summary = publishable.withColumn("needs_revision", F.lit(True))
    store.write(refresh.revision_rows(summary, data_sets, as_of, run_id), root, "revisions", run_id)
    return revs.latest_revision(data_sets.join(publishable, "dataset_name", "left_semi"),
                                store.visible_revisions(spark, root).withColumn("updated_at", F.col("created_at")))
