"""Finding revisions that published error pages or broken files as data, and correcting them.

The scheduled runs publish any successful response. Here their revisions are
replayed with each payload's validity. A dataset whose newest revision holds
invalid payloads gets one more revision, in which each of them is replaced by the
newest valid payload that its source had given before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import fetch_log, payloads
from tidemark.plans import refresh, replay, store


def checked_assets(snapshots: DataFrame, first_run: dt.datetime = replay.FIRST_RUN) -> DataFrame:
    """The assets of all replayed revisions, with ``is_valid`` and the last earlier valid fetch as ``before``."""
    before = Window.partitionBy("source_id").orderBy(*fetch_log.fetch_order()).rowsBetween(Window.unboundedPreceding, -1)
    good = F.when(F.col("is_valid"), F.struct("fetch_id", "fetched_at", "md5", "size"))
    checked = payloads.validated_fetches(snapshots).select(
        "fetch_id", "is_valid", F.last(good, ignorenulls=True).over(before).alias("before"))
    assets = fetch_log.materialize(replay.replayed_assets(snapshots, first_run).select(
        "run_at", "dataset_name", "source_id", "fetch_id", "fetched_at", "bucket", "object_key", "md5", "size", "changed"))
    committed = assets.filter("changed").select("run_at", "dataset_name").distinct()
    return assets.join(committed, ["run_at", "dataset_name"], "left_semi").join(checked, "fetch_id")


def revision_faults(assets: DataFrame) -> DataFrame:
    """Per revision its assets, the invalid ones, those with a replacement, and when the dataset was ``good_again_at``."""
    counts = assets.groupBy("run_at", "dataset_name").agg(
        F.count("*").alias("n_assets"), F.count_if(~F.col("is_valid")).alias("n_invalid"),
        F.count_if(~F.col("is_valid") & F.col("before").isNotNull()).alias("n_replaceable"))
    later = Window.partitionBy("dataset_name").orderBy("run_at").rowsBetween(1, Window.unboundedFollowing)
    last = Window.partitionBy("dataset_name")
    return (counts.withColumn("good_again_at", F.min(F.when(F.col("n_invalid") == 0, F.col("run_at"))).over(later))
            .withColumn("is_newest", F.col("run_at") == F.max("run_at").over(last)))


def recall_bad_revisions(spark: SparkSession, snapshots: DataFrame, data_sets: DataFrame, root: str, run_at,
                         run_id: int) -> DataFrame:
    """Correct what can be corrected in the store below ``root``, and report every revision with invalid payloads.

    A dataset is corrected when all invalid payloads of its newest revision
    have a replacement; the others stand in the report with fewer
    ``n_replaceable`` than ``n_invalid``. The correction holds all payloads of
    the dataset. Datasets that an earlier run has corrected since their newest
    revision are left alone.
    """
    assets = fetch_log.materialize(checked_assets(snapshots))
    faults = fetch_log.materialize(revision_faults(assets).filter("n_invalid > 0"))
    corrected = (store.visible_revisions(spark, root).filter(F.col("run_id") < run_id)
                 .groupBy("dataset_name").agg(F.max("created_at").alias("corrected_at")))
    wrong = (faults.filter("is_newest and n_replaceable = n_invalid").join(corrected, "dataset_name", "left")
             .filter("corrected_at is null or corrected_at < run_at").select("run_at", "dataset_name"))
    used = F.when(F.col("is_valid"), F.struct("fetch_id", "fetched_at", "md5", "size")).otherwise(F.col("before"))
    plan = (assets.join(wrong, ["run_at", "dataset_name"], "left_semi")
            .select("source_id", "dataset_name", "bucket", "object_key", used.alias("used"))
            .select("used.fetch_id", "source_id", "dataset_name", "bucket", "object_key", "used.fetched_at", "used.md5", "used.size",
                    F.lit("modified").alias("status"), F.lit(True).alias("has_changes"), F.lit(True).alias("needs_revision"),
                    F.lit(None).cast("string").alias("stored_etag"), F.lit(None).cast("long").alias("object_run_id")))
    refresh.publish(spark, snapshots, refresh.write_plan(spark, plan, root, run_id), data_sets, None, root, run_at, run_id)
    return faults.drop("is_newest")
