"""Publishing what failed imports left behind.

When an import fails after its payloads were stored, later runs compare with the
store, see no change and never publish them. This plan compares three things: each
source's current payload, the stored object of its key, and the assets of the
dataset's newest finalized revision. A payload that the store holds and the
revision lacks was missed, and its dataset gets a revision of all current payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import digests
from tidemark.operators import catalog, changes, fetch_log, revisions as revs
from tidemark.plans import refresh, store

KEY = ["bucket", "object_key"]


def published_tags(spark: SparkSession, revisions: DataFrame, revision_assets: DataFrame, root: str,
                   before_run: int) -> DataFrame:
    """``dataset_name, bucket, object_key, tag`` of each newest finalized revision, those of earlier runs included."""
    columns = ["revision_id", "dataset_name", "finalized", "created_at"]
    own = store.visible_revisions(spark, root).filter(F.col("run_id") < before_run)
    own_assets = store.read(spark, root, "revision_assets").filter(F.col("run_id") < before_run)
    newest = revs.newest_finalized(revisions.select(*columns).union(own.select(*columns)))
    assets = revision_assets.select("revision_id", *KEY, "etag").union(own_assets.select("revision_id", *KEY, "etag"))
    return assets.join(newest.select("revision_id", "dataset_name"), "revision_id").select(
        "dataset_name", *KEY, digests.unquote(F.col("etag")).alias("tag")).distinct()


def current_payloads(asset_sources: DataFrame, snapshots: DataFrame, as_of, part_size: int) -> DataFrame:
    """Each source's newest payload known at ``as_of``, keyed and fingerprinted, under the source's dataset."""
    as_of = F.lit(as_of).cast("timestamp")
    known = snapshots.filter((F.col("fetched_at") <= as_of) & (F.col("landed_at") <= as_of))
    good = fetch_log.fetches(known, part_size, with_keys=True).filter(~F.col("failed"))
    return (fetch_log.latest_fetch_per_source(good).drop("dataset_name")
            .join(asset_sources.select("source_id", "dataset_name"), "source_id"))


def plan_missed(spark: SparkSession, asset_sources: DataFrame, snapshots: DataFrame, stored_objects: DataFrame,
                data_sets: DataFrame, revisions: DataFrame, revision_assets: DataFrame, root: str, as_of, run_id: int,
                part_size: int = digests.DEFAULT_PART_SIZE) -> DataFrame:
    """Current payloads of every dataset that had a revision, with ``missed`` and the dataset's ``needs_revision``."""
    manifest = refresh.store_manifest(stored_objects, store.committed_objects(spark, root, run_id))
    rows = fetch_log.materialize(
        changes.classify(current_payloads(asset_sources, snapshots, as_of, part_size), manifest)
        .join(revisions.select("dataset_name").distinct(), "dataset_name", "left_semi"))
    by_tag = rows.select("source_id", "dataset_name", *KEY, F.explode(F.array("md5", "multipart_etag")).alias("tag"))
    published = (by_tag.join(published_tags(spark, revisions, revision_assets, root, run_id), ["dataset_name", *KEY, "tag"],
                             "left_semi").select("source_id").distinct().withColumn("_published", F.lit(True)))
    # A key may also be shared with a source whose dataset never had a revision, so all current payloads are compared.
    shared = (current_payloads(asset_sources, snapshots, as_of, part_size).groupBy(*KEY)
              .agg(F.count_distinct("source_id").alias("_sources")).filter("_sources > 1")
              .select(*KEY, F.lit(True).alias("_shared")))
    rows = (rows.join(published, "source_id", "left").join(shared, KEY, "left")
            .withColumn("missed", (F.col("status") == "unchanged") & F.col("_published").isNull()))
    valid = catalog.validate_data_sets(data_sets).filter("is_valid").select("dataset_name", F.lit(True).alias("_valid"))
    summary = (rows.groupBy("dataset_name").agg(F.bool_or("missed").alias("_any"), F.count_if("_shared").alias("_n_shared"))
               .join(valid, "dataset_name", "left")
               .select("dataset_name", (F.col("_any") & (F.col("_n_shared") == 0) & F.col("_valid").isNotNull())
                       .alias("needs_revision")))
    tags = manifest.select(*KEY, F.col("etag").alias("stored_etag"), "object_run_id")
    # Payloads that the store lacks are part of the revision too, so those are written; others are not.
    return (rows.join(summary, "dataset_name").join(tags, KEY, "left")
            .withColumn("has_changes", F.col("has_changes") & F.col("needs_revision"))
            .select("fetch_id", "source_id", "dataset_name", *KEY, "fetched_at", "md5", "size", "status", "has_changes",
                    "needs_revision", "stored_etag", "object_run_id", "missed"))


def publish_missed_changes(spark: SparkSession, asset_sources: DataFrame, snapshots: DataFrame, stored_objects: DataFrame,
                           data_sets: DataFrame, revisions: DataFrame, revision_assets: DataFrame, root: str, as_of,
                           run_id: int, part_size: int = digests.DEFAULT_PART_SIZE) -> DataFrame:
    """Commit a revision of each dataset with missed payloads; per dataset, its assets and how many were missed.

    A dataset with invalid settings, or with two sources on one key, is
    reported but not revised.
    """
    plan = refresh.write_plan(spark, plan_missed(spark, asset_sources, snapshots, stored_objects, data_sets, revisions,
                                                 revision_assets, root, as_of, run_id, part_size), root, run_id)
    refresh.publish(spark, snapshots, plan, data_sets, None, root, as_of, run_id)
    return plan.groupBy("dataset_name").agg(F.count("*").alias("n_assets"), F.count_if("missed").alias("n_missed"),
                                            F.bool_and("needs_revision").alias("revised"))
