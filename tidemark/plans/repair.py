"""Putting published payloads back where the object store has lost them.

The bytes come from the fetch log, found by the tags that the newest revisions
list. Restored payloads go to the table ``restored`` of a store, one row per
object, so that a stopped repair can be run again and a second one finds nothing
to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import digests
from tidemark.operators import fetch_log, published, revisions as revs
from tidemark.plans import store

KEY = ["bucket", "object_key"]
RESTORED = "bucket string, object_key string, md5 string, size bigint, content binary, run_id bigint"


def restored_objects(spark: SparkSession, root: str) -> DataFrame:
    """The payloads that earlier repairs wrote below ``root``."""
    return store.read(spark, root, "restored", RESTORED)


def plan_repair(revisions: DataFrame, revision_assets: DataFrame, snapshots: DataFrame, present: DataFrame,
                part_size: int = digests.DEFAULT_PART_SIZE) -> DataFrame:
    """Per published object: its ``outcome``, and the digest, size and ``payload_id`` of the bytes to restore.

    ``present`` lists the objects that exist, which are left alone whatever
    they hold. Of the others, those with an asset whose bytes were never
    fetched are ``no_bytes``, and those whose assets name different bytes
    are in ``conflict``.
    """
    manifest = revs.current_manifest(revisions, revision_assets).select(*KEY, "etag").distinct()
    present = present.select(*KEY).distinct()
    kept = manifest.select(*KEY).distinct().join(present, KEY, "left_semi")
    lost = published.with_payload(manifest.join(present, KEY, "left_anti"), snapshots, part_size)
    content = F.struct("md5", "size", "payload_id")
    judged = lost.groupBy(*KEY).agg(F.count_if(F.col("payload_id").isNull()).alias("_unknown"),
                                    F.min(content).alias("_least"), F.max(content).alias("_greatest"))
    outcome = (F.when(F.col("_unknown") > 0, "no_bytes").when(F.col("_least") != F.col("_greatest"), "conflict")
               .otherwise("restored"))
    judged = judged.withColumn("outcome", outcome)
    found = [F.when(F.col("outcome") == "restored", F.col(f"_least.{c}")).alias(c) for c in ("md5", "size", "payload_id")]
    return judged.select(*KEY, "outcome", *found).unionByName(
        kept.withColumn("outcome", F.lit("present")), allowMissingColumns=True)


def repair_store(spark: SparkSession, revisions: DataFrame, revision_assets: DataFrame, stored_objects: DataFrame,
                 snapshots: DataFrame, root: str, run_id: int, part_size: int = digests.DEFAULT_PART_SIZE) -> DataFrame:
    """Write the lost payloads that can be recovered, byte for byte, and report every published object."""
    earlier = restored_objects(spark, root).filter(F.col("run_id") < run_id)
    present = stored_objects.select(*KEY).union(earlier.select(*KEY))
    plan = fetch_log.materialize(plan_repair(revisions, revision_assets, snapshots, present, part_size))
    wanted = plan.filter("outcome = 'restored'").select(*KEY, "md5", "size", F.col("payload_id").alias("fetch_id"))
    bodies = snapshots.select("fetch_id", "content").join(wanted.select("fetch_id").distinct(), "fetch_id", "left_semi")
    # A fetch may have landed twice, and one content may belong to several keys.
    bodies = bodies.dropDuplicates(["fetch_id"])
    store.write(wanted.join(bodies, "fetch_id").select(*KEY, "md5", "size", "content"), root, "restored", run_id)
    return plan.drop("payload_id")
