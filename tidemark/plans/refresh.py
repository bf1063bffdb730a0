"""The scheduled refresh: classify each source's fetch of the week, write changes, commit revisions.

A run is identified by ``run_id`` and dated by ``run_at``. Its steps, in order:

1. plan: each source's latest fetch in ``(run_at - 7 days, run_at]`` is keyed
   and classified against the store (the object listing overlaid with the
   payloads committed by earlier runs); the plan is written first so every
   later step reads the same input;
2. payloads of new and modified keys are written byte for byte;
3. revision assets: every asset of each revised dataset, in import batches;
4. change-set requests for revised datasets linked to a product, and one
   outcome per dataset;
5. revision rows, finalized, last. Until they exist the run is invisible.

Rerunning the same ``run_id`` overwrites that run's partitions, so an
interrupted run is finished by running it again.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import digests
from tidemark.operators import catalog, changes, fetch_log, fingerprint
from tidemark.plans import store
from tidemark.plans.replay import FIRST_RUN, WEEK_MICROS

log = logging.getLogger(__name__)

RUN_WINDOW_DAYS = 7
COMMENT_PREFIX = "Revision Updates v"


def run_window(snapshots: DataFrame, run_at) -> DataFrame:
    run_at = F.lit(run_at).cast("timestamp")
    return snapshots.filter((F.col("fetched_at") > run_at - F.expr(f"INTERVAL {RUN_WINDOW_DAYS} DAYS"))
                            & (F.col("fetched_at") <= run_at))


def run_fetches(snapshots: DataFrame, part_size: int = digests.DEFAULT_PART_SIZE) -> DataFrame:
    """Each source's latest fetch among those of the run, keyed and fingerprinted.

    Sources that map to the same key, in one dataset or several, are all
    marked failed: the publisher cannot store both.
    """
    rows = fetch_log.latest_fetch_per_source(fetch_log.fetches(snapshots, part_size, with_keys=True))
    w = Window.partitionBy("bucket", "object_key")
    collide = F.min("source_id").over(w) != F.max("source_id").over(w)
    return rows.withColumn("collision", collide).withColumn("failed", F.col("failed") | F.col("collision"))


def store_manifest(stored_objects: DataFrame, committed: DataFrame | None) -> DataFrame:
    """``bucket, object_key, tag, etag, object_run_id`` of the store as a run sees it."""
    listing = fingerprint.stored_tags(stored_objects).withColumn("object_run_id", F.lit(None).cast("long"))
    if committed is None:
        return listing
    written = committed.select("bucket", "object_key", F.col("md5").alias("tag"),
                               F.concat(F.lit('"'), F.col("md5"), F.lit('"')).alias("etag"),
                               F.col("run_id").alias("object_run_id"))
    return listing.join(written, ["bucket", "object_key"], "left_anti").unionByName(written)


def plan_run(snapshots: DataFrame, stored_objects: DataFrame, data_sets: DataFrame,
             committed: DataFrame | None = None, part_size: int = digests.DEFAULT_PART_SIZE) -> DataFrame:
    """Classified run fetches with the dataset's ``needs_revision`` flag."""
    manifest = store_manifest(stored_objects, committed)
    rows = changes.classify(run_fetches(snapshots, part_size), manifest)
    rows = rows.join(manifest.select("bucket", "object_key", F.col("etag").alias("stored_etag"), "object_run_id"),
                     ["bucket", "object_key"], "left")
    valid = catalog.validate_data_sets(data_sets).select("dataset_name", F.col("is_valid").alias("_valid"))
    summary = (changes.summarize(rows).join(valid, "dataset_name", "left")
               .select("dataset_name", (F.col("needs_revision") & F.coalesce(F.col("_valid"), F.lit(False)))
                       .alias("needs_revision")))
    return rows.join(summary, "dataset_name")


def summarize_plan(plan: DataFrame) -> DataFrame:
    """Per dataset: run fetches, changed, failed, needs_revision and import jobs."""
    out = plan.groupBy("dataset_name").agg(
        F.count("*").alias("n_assets"),
        F.count_if(F.col("has_changes")).alias("n_changed"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        F.bool_and("needs_revision").alias("needs_revision"))
    jobs = F.when(F.col("needs_revision"), F.ceil(F.col("n_assets") / F.lit(changes.IMPORT_BATCH_SIZE))).otherwise(0)
    return out.withColumn("n_import_jobs", jobs.cast("long"))


def revision_id(dataset_name, run_id):
    """A 32-hex id stable across reruns of a run and unique per dataset and run."""
    return F.md5(F.to_json(F.struct(dataset_name.alias("d"), run_id.cast("long").alias("r"))))


def comment_for(run_at) -> F.Column:
    return F.concat(F.lit(COMMENT_PREFIX), F.date_format(F.lit(run_at).cast("timestamp"), "yyyy-MM-dd"))


def _plan_columns(plan: DataFrame) -> DataFrame:
    return plan.select("fetch_id", "source_id", "dataset_name", "bucket", "object_key", "fetched_at", "md5", "size",
                       "status", "has_changes", "needs_revision", "stored_etag", "object_run_id")


def write_objects(snapshots: DataFrame, plan: DataFrame, root: str, run_id: int) -> None:
    """Write the payloads of new and modified keys of the run under its ``run_id``."""
    changed = plan.filter(F.col("has_changes")).select("fetch_id", "bucket", "object_key", "dataset_name",
                                                       "fetched_at", "md5", "size")
    payloads = snapshots.select("fetch_id", "content").join(changed.select("fetch_id"), "fetch_id", "left_semi")
    objects = (payloads.dropDuplicates(["fetch_id"]).join(changed, "fetch_id")
               .select("bucket", "object_key", "dataset_name", "fetch_id", "fetched_at", "md5", "size", "content",
                       F.lit(run_id).cast("long").alias("run_id")))
    store.write(objects, root, "objects", run_id)


def revision_asset_rows(plan: DataFrame, run_id: int) -> DataFrame:
    """All assets of each revised dataset, batched, with the tag and the run holding their bytes."""
    assets = plan.filter(F.col("needs_revision"))
    batched = changes.batch_numbers(assets)
    etag = F.when(F.col("has_changes"), F.concat(F.lit('"'), F.col("md5"), F.lit('"'))).otherwise(F.col("stored_etag"))
    holder = F.when(F.col("has_changes"), F.lit(run_id)).otherwise(F.col("object_run_id"))
    return batched.select("dataset_name", revision_id(F.col("dataset_name"), F.lit(run_id)).alias("revision_id"),
                          "source_id", "bucket", "object_key", etag.alias("etag"), "size", "job_num", "total_jobs",
                          holder.cast("long").alias("object_run_id"), F.lit(run_id).cast("long").alias("run_id"))


def revision_rows(plan_summary: DataFrame, data_sets: DataFrame, run_at, run_id: int) -> DataFrame:
    revised = plan_summary.filter(F.col("needs_revision")).select("dataset_name")
    rid = revision_id(F.col("dataset_name"), F.lit(run_id))
    arn = data_sets.select("dataset_name", "dataset_arn")
    return (revised.join(arn, "dataset_name", "left")
            .select("dataset_name", rid.alias("revision_id"),
                    F.concat(F.col("dataset_arn"), F.lit("/revisions/"), rid).alias("revision_arn"),
                    comment_for(run_at).alias("comment"), F.lit(True).alias("finalized"),
                    F.lit(run_at).cast("timestamp").alias("created_at"), F.lit(run_id).cast("long").alias("run_id")))


def change_set_rows(revs: DataFrame, data_sets: DataFrame, products: DataFrame, run_id: int) -> DataFrame:
    linked = data_sets.filter(catalog.has_product(F.col("product_id"))).select("dataset_name", "product_id", "dataset_arn")
    details = F.to_json(F.struct(F.col("dataset_arn").alias("DataSetArn"),
                                 F.array(F.col("revision_arn")).alias("RevisionArns")))
    return (revs.select("dataset_name", "revision_id", "revision_arn").join(linked, "dataset_name")
            .join(products.select("product_id", "entity_identifier", "entity_type"), "product_id")
            .select("revision_id", F.lit("AddRevisions").alias("change_type"), "entity_identifier", "entity_type",
                    details.alias("details"), F.lit(run_id).cast("long").alias("run_id")))


def outcome_rows(plan_summary: DataFrame, data_sets: DataFrame, run_id: int) -> DataFrame:
    ds = data_sets.select("dataset_name", "product_id", F.lit(True).alias("_known"))
    joined = plan_summary.join(ds, "dataset_name", "left")
    outcome = (F.when(F.col("n_failed") > 0, F.struct(F.lit("fetch_failed"), F.lit(None).cast("int")))
               .when((F.col("n_changed") == 0) & ~F.col("needs_revision"), F.struct(F.lit("up_to_date"), F.lit(200)))
               .when(~F.col("needs_revision"), F.struct(F.lit("invalid_settings"), F.lit(None).cast("int")))
               .when(F.col("_known").isNull() | ~catalog.has_product(F.col("product_id")),
                     F.struct(F.lit("initial_revision"), F.lit(None).cast("int")))
               .otherwise(F.struct(F.lit("change_set_requested"), F.lit(200))))
    return joined.select("dataset_name", outcome.alias("_o"), F.lit(run_id).cast("long").alias("run_id")).select(
        "dataset_name", F.col("_o.col1").alias("outcome"), F.col("_o.col2").alias("status_code"), "run_id")


def default_run_at(snapshots: DataFrame):
    """The scheduled run (a Friday 12:00 UTC) whose window saw the most sources, the latest on ties.

    Runs are weekly, so each fetch belongs to the first Friday noon at or
    after it; one small aggregate over (run, source) picks the run.
    """
    first_micros = int(FIRST_RUN.timestamp() * 1_000_000)
    run_idx = F.ceil((F.unix_micros(F.col("fetched_at")) - F.lit(first_micros)) / F.lit(float(WEEK_MICROS)))
    busiest = (snapshots.select(run_idx.cast("long").alias("run_idx"), "source_id")
               .groupBy("run_idx").agg(F.count_distinct("source_id").alias("n"))
               .orderBy(F.col("n").desc(), F.col("run_idx").desc()).first())
    if busiest is None:
        return FIRST_RUN
    return FIRST_RUN + dt.timedelta(days=7 * int(busiest["run_idx"]))


def next_friday_noon(ts: dt.datetime) -> dt.datetime:
    ts = ts.astimezone(dt.timezone.utc)
    candidate = dt.datetime(ts.year, ts.month, ts.day, 12, tzinfo=dt.timezone.utc)
    candidate += dt.timedelta(days=(4 - candidate.weekday()) % 7)
    if candidate < ts:
        candidate += dt.timedelta(days=7)
    return candidate


def prepare_run(spark: SparkSession, snapshots: DataFrame, stored_objects: DataFrame, data_sets: DataFrame,
                root: str, run_id: int, part_size: int = digests.DEFAULT_PART_SIZE) -> DataFrame:
    """Plan a run of the given fetches and write the plan to the store; returns the plan as read back."""
    unfinished = store.unfinished_runs(spark, root).filter(F.col("run_id") == run_id)
    if unfinished.limit(1).count():
        log.info("run %s was interrupted before its revision rows; its partial output is replaced", run_id)
    committed = store.committed_objects(spark, root, run_id)
    plan = _plan_columns(plan_run(snapshots, stored_objects, data_sets, committed, part_size))
    return write_plan(spark, plan, root, run_id)


def write_plan(spark: SparkSession, plan: DataFrame, root: str, run_id: int) -> DataFrame:
    """Fix the input of a run's later steps by writing its plan; returns the plan as read back."""
    schema = plan.schema
    store.write(plan, root, "plans", run_id)
    written = store.read(spark, root, "plans", schema.add("run_id", "long"))
    return written.filter(F.col("run_id") == run_id).drop("run_id")


def publish(spark: SparkSession, snapshots: DataFrame, plan: DataFrame, data_sets: DataFrame,
            products: DataFrame | None, root: str, run_at, run_id: int, stop_before_revisions: bool = False) -> DataFrame:
    """Write what a written plan asks for, the revision rows last; returns the per-dataset summary.

    Without ``products``, no requests to add revisions to them are written.
    """
    summary = summarize_plan(plan)
    write_objects(snapshots, plan, root, run_id)
    store.write(revision_asset_rows(plan, run_id), root, "revision_assets", run_id)
    revs = revision_rows(summary, data_sets, run_at, run_id)
    if products is not None:
        store.write(change_set_rows(revs, data_sets, products, run_id), root, "change_sets", run_id)
    store.write(outcome_rows(summary, data_sets, run_id), root, "outcomes", run_id)
    if not stop_before_revisions:
        store.write(revs, root, "revisions", run_id)
    return summary


def refresh(spark: SparkSession, snapshots: DataFrame, stored_objects: DataFrame, data_sets: DataFrame,
            products: DataFrame, root: str, run_at, run_id: int, part_size: int = digests.DEFAULT_PART_SIZE,
            stop_before_revisions: bool = False) -> DataFrame:
    """Run the whole refresh into the store under ``root``; returns the per-dataset summary."""
    fetched = run_window(snapshots, run_at)
    plan = prepare_run(spark, fetched, stored_objects, data_sets, root, run_id, part_size)
    return publish(spark, fetched, plan, data_sets, products, root, run_at, run_id, stop_before_revisions)


def written_objects(spark: SparkSession, root: str, run_id: int) -> DataFrame:
    """Payloads of a run as they read back from the store, with digest and size of the stored bytes."""
    objects = store.read(spark, root, "objects").filter(F.col("run_id") == run_id)
    return objects.select("bucket", "object_key", F.md5("content").alias("md5"),
                          F.length("content").cast("long").alias("size"), "run_id")


def committed_revisions(spark: SparkSession, root: str, run_id: int) -> DataFrame:
    """Revisions of a run as readers see them, with their attached asset counts."""
    revs = store.visible_revisions(spark, root).filter(F.col("run_id") == run_id)
    assets = (store.visible_revision_assets(spark, root).filter(F.col("run_id") == run_id)
              .groupBy("revision_id").agg(F.count("*").alias("n_assets")))
    n = F.coalesce(F.col("n_assets"), F.lit(0)).cast("long")
    return revs.join(assets, "revision_id", "left").select(
        "dataset_name", "revision_id", "comment", "finalized", n.alias("n_assets"),
        F.ceil(n / F.lit(changes.IMPORT_BATCH_SIZE)).cast("long").alias("n_import_jobs"))
