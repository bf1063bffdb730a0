"""Table-level jobs: each reads the service tables below ``root`` and returns a DataFrame.

Every function here has the signature ``(spark, root)``. Parameters beyond
the tables take the defaults below; the operators they call accept them
explicitly. Jobs that write (stores, outboxes, stream sinks) write below a
new folder under the session's ``spark.checkpoint.dir`` and return what they
wrote as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import (catalog, changes, drift, fetch_log, fingerprint, health, imports, models, payloads,
                                published, publishing, revisions, similarity, stats, vintages)
from tidemark.plans import archive, initial, missed, recall, refresh, repair, replay, store
from tidemark.session import fresh_dir
from tidemark.sources.tables import Tables
from tidemark.streaming import alerts, change_stream as change_stream_op, import_status as import_stream
from tidemark.streaming import incremental, overdue, runner, volume

UTC = dt.timezone.utc
# Point in time for the "as of" reports on the fetch log.
REPORT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=UTC)
# Revisions before this time may be withdrawn.
KEEP_FROM = dt.datetime(2026, 1, 1, tzinfo=UTC)
# Point in time after the whole history, for revision audits and first publication.
AUDIT_AS_OF = dt.datetime(2027, 2, 1, tzinfo=UTC)
STALE_DAYS = 90
LATE_AFTER_HOURS = 1.0
RUN_ID = 1


# Settings and catalog

def asset_keys(spark: SparkSession, root: str) -> DataFrame:
    return catalog.asset_keys(Tables(spark, root).asset_sources)


def validate_data_sets(spark: SparkSession, root: str) -> DataFrame:
    return catalog.validate_data_sets(Tables(spark, root).data_sets)


def key_collisions(spark: SparkSession, root: str) -> DataFrame:
    return catalog.key_collisions(Tables(spark, root).asset_sources)


def shared_source_urls(spark: SparkSession, root: str) -> DataFrame:
    return catalog.shared_source_urls(Tables(spark, root).asset_sources)


def product_link_check(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.product_link_check(t.data_sets, t.products)


# Fingerprints and change detection

def content_md5(spark: SparkSession, root: str) -> DataFrame:
    return fingerprint.content_md5(Tables(spark, root).snapshots)


def multipart_etag(spark: SparkSession, root: str) -> DataFrame:
    return fingerprint.multipart_etag(Tables(spark, root).snapshots)


def verify_etags(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fingerprint.verify_etags(t.snapshots, t.stored_objects)


def detect_changes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return changes.detect_changes(t.snapshots, t.stored_objects)


def change_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return changes.change_summary(t.snapshots, t.stored_objects)


def select_revision_assets(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return changes.select_revision_assets(t.snapshots, t.stored_objects)


def batch_assets(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return changes.batch_assets(t.snapshots, t.stored_objects)


# Revision history

def current_manifest(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return revisions.current_manifest(t.revisions, t.revision_assets)


def latest_revision(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return revisions.latest_revision(t.data_sets, t.revisions)


def revision_diff(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return revisions.revision_diff(t.revisions, t.revision_assets)


def revision_history_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return revisions.revision_history_summary(t.revisions, t.revision_assets)


def stuck_revisions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return revisions.stuck_revisions(t.revisions, imports.import_status(t.import_job_events), AUDIT_AS_OF)


def redundant_revisions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return revisions.redundant_revisions(t.revisions, t.revision_assets)


def comment_date_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return revisions.comment_date_mismatch(Tables(spark, root).revisions)


def orphan_objects(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return revisions.orphan_objects(t.stored_objects, t.asset_sources, t.revisions, t.revision_assets)


def missing_objects(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return revisions.missing_objects(t.revisions, t.revision_assets, t.stored_objects)


def manifest_drift(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return revisions.manifest_drift(t.revisions, t.revision_assets, t.stored_objects)


def publish_latency(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return revisions.publish_latency(t.revisions, t.revision_assets, t.snapshots)


def published_series_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The series published at the report time; assets with missing or invalid bytes go to the table ``problems``."""
    t = Tables(spark, root)
    assets = fetch_log.materialize(published.assets_as_of(t.revisions, t.revision_assets, t.snapshots, REPORT_AS_OF))
    assets.filter("problem is not null").write.parquet(f"{fresh_dir(spark, 'published_series')}/problems")
    return published.series_of(assets, t.snapshots)


def revision_release_notes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return published.revision_release_notes(t.revisions, t.revision_assets, t.snapshots)


# Imports and publishing

def import_status(spark: SparkSession, root: str) -> DataFrame:
    return imports.import_status(Tables(spark, root).import_job_events)


def import_job_durations(spark: SparkSession, root: str) -> DataFrame:
    return imports.import_job_durations(Tables(spark, root).import_job_events)


def product_change_sets(spark: SparkSession, root: str) -> DataFrame:
    """Build the change-set requests and write them as an outbox table."""
    t = Tables(spark, root)
    requests = publishing.product_change_sets(t.revisions, t.data_sets, t.products, t.change_set_receipts)
    path = fresh_dir(spark, "change_set_outbox")
    requests.write.mode("overwrite").parquet(path)
    return spark.read.schema(requests.schema).parquet(path)


def run_outcomes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return publishing.run_outcomes(t.revisions, t.import_job_events, t.data_sets, t.change_set_receipts)


def unacknowledged_revisions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return publishing.unacknowledged_revisions(t.revisions, t.data_sets, t.change_set_receipts)


def dataset_status_board(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return publishing.dataset_status_board(t.data_sets, t.asset_sources, t.snapshots, t.revisions,
                                           t.import_job_events, t.change_set_receipts)


def initial_publication(spark: SparkSession, root: str) -> DataFrame:
    """Check never-revised datasets and publish a first revision of each publishable one.

    Whether the newest revision of each published dataset is finalized is
    written to the table ``newest_revisions`` beside the store.
    """
    t = Tables(spark, root)
    report = publishing.initial_publication(t.data_sets, t.asset_sources, t.snapshots, t.revisions, AUDIT_AS_OF)
    path = fresh_dir(spark, "initial_publication")
    report.write.mode("overwrite").parquet(f"{path}/report")
    report = spark.read.schema(report.schema).parquet(f"{path}/report")
    newest = initial.publish_initial(spark, report, t.asset_sources, t.snapshots, t.data_sets, f"{path}/store",
                                     AUDIT_AS_OF, RUN_ID)
    newest.write.parquet(f"{path}/newest_revisions")
    return report


# Fetch log

def snapshot_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Write the deduplicated fetch log as a table and return it as read back."""
    deduped = health.snapshot_dedup(Tables(spark, root).snapshots)
    path = fresh_dir(spark, "snapshot_dedup")
    deduped.write.mode("overwrite").parquet(path)
    return spark.read.schema(deduped.schema).parquet(path)


def fetch_health(spark: SparkSession, root: str) -> DataFrame:
    return health.fetch_health(Tables(spark, root).snapshots)


def fetch_error_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return health.fetch_error_breakdown(Tables(spark, root).snapshots)


def failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    return health.failure_streaks(Tables(spark, root).snapshots)


def late_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return health.late_snapshots(Tables(spark, root).snapshots, LATE_AFTER_HOURS)


def latest_good_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return health.latest_good_snapshot(Tables(spark, root).snapshots, REPORT_AS_OF)


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return health.source_freshness(t.asset_sources, t.snapshots, REPORT_AS_OF)


def stale_sources(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return health.stale_sources(t.asset_sources, t.snapshots, REPORT_AS_OF, STALE_DAYS)


def change_cadence(spark: SparkSession, root: str) -> DataFrame:
    return health.change_cadence(Tables(spark, root).snapshots)


def missed_fetch_weeks(spark: SparkSession, root: str) -> DataFrame:
    return health.missed_fetch_weeks(Tables(spark, root).snapshots)


def weekly_ingest_volume(spark: SparkSession, root: str) -> DataFrame:
    return health.weekly_ingest_volume(Tables(spark, root).snapshots)


def cosmetic_changes(spark: SparkSession, root: str) -> DataFrame:
    return health.cosmetic_changes(Tables(spark, root).snapshots)


def duplicate_payloads(spark: SparkSession, root: str) -> DataFrame:
    return health.duplicate_payloads(Tables(spark, root).snapshots)


# Payload contents

def payload_validation(spark: SparkSession, root: str) -> DataFrame:
    """Validate every payload and write the invalid ones with their reason to a quarantine table."""
    snaps = Tables(spark, root).snapshots
    path = fresh_dir(spark, "payload_validation")
    checks = payloads.payload_validation(snaps)
    checks.write.mode("overwrite").parquet(f"{path}/checks")
    checks = spark.read.schema(checks.schema).parquet(f"{path}/checks")
    payloads.quarantine(snaps, checks).write.mode("overwrite").parquet(f"{path}/quarantine")
    return checks


def snapshot_observations(spark: SparkSession, root: str) -> DataFrame:
    return payloads.snapshot_observations(Tables(spark, root).snapshots)


def latest_observations(spark: SparkSession, root: str) -> DataFrame:
    return payloads.latest_observations(Tables(spark, root).snapshots)


def observation_restatements(spark: SparkSession, root: str) -> DataFrame:
    return payloads.observation_restatements(Tables(spark, root).snapshots)


def first_release_values(spark: SparkSession, root: str) -> DataFrame:
    return payloads.first_release_values(Tables(spark, root).snapshots)


def series_calendar_check(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return payloads.series_calendar_check(t.asset_sources, t.snapshots)


def missing_value_report(spark: SparkSession, root: str) -> DataFrame:
    return payloads.missing_value_report(Tables(spark, root).snapshots)


def payload_size_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.payload_size_stats(Tables(spark, root).snapshots)


def payload_size_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return stats.payload_size_quantiles_approx(Tables(spark, root).snapshots)


def distinct_payloads(spark: SparkSession, root: str) -> DataFrame:
    return stats.distinct_payloads(Tables(spark, root).snapshots)


def distinct_payloads_approx(spark: SparkSession, root: str) -> DataFrame:
    return stats.distinct_payloads_approx(Tables(spark, root).snapshots)


def near_duplicate_series(spark: SparkSession, root: str) -> DataFrame:
    return similarity.near_duplicate_series(Tables(spark, root).snapshots)


def next_change_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return models.next_change_forecast(t.asset_sources, t.snapshots)


def payload_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    return models.payload_anomaly_model(Tables(spark, root).snapshots)


# Runs

def weekly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled run whose window saw the most sources, into a new store."""
    t = Tables(spark, root)
    snaps = t.snapshots
    return refresh.refresh(spark, snaps, t.stored_objects, t.data_sets, t.products, fresh_dir(spark, "store"),
                           refresh.default_run_at(snaps), RUN_ID)


def write_changed_objects(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    snaps = t.snapshots
    path = fresh_dir(spark, "store")
    run_at = refresh.default_run_at(snaps)
    fetched = refresh.run_window(snaps, run_at)
    plan = refresh.prepare_run(spark, fetched, t.stored_objects, t.data_sets, path, RUN_ID)
    refresh.write_objects(fetched, plan, path, RUN_ID)
    return refresh.written_objects(spark, path, RUN_ID)


def commit_revisions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    snaps = t.snapshots
    path = fresh_dir(spark, "store")
    refresh.refresh(spark, snaps, t.stored_objects, t.data_sets, t.products, path, refresh.default_run_at(snaps), RUN_ID)
    return refresh.committed_revisions(spark, path, RUN_ID)


def resume_interrupted_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stop a run before its revision rows, run it again, and report the visible revisions."""
    t = Tables(spark, root)
    snaps = t.snapshots
    path = fresh_dir(spark, "store")
    run_at = refresh.default_run_at(snaps)
    refresh.refresh(spark, snaps, t.stored_objects, t.data_sets, t.products, path, run_at, RUN_ID,
                    stop_before_revisions=True)
    refresh.refresh(spark, snaps, t.stored_objects, t.data_sets, t.products, path, run_at, RUN_ID)
    revs = store.visible_revisions(spark, path).filter(F.col("run_id") == RUN_ID)
    assets = store.visible_revision_assets(spark, path).filter(F.col("run_id") == RUN_ID)
    n_assets = assets.groupBy("revision_id").agg(F.count("*").alias("n_assets"))
    return (revs.join(n_assets, "revision_id", "left").groupBy("dataset_name")
            .agg(F.count("*").alias("n_revisions"), F.coalesce(F.sum("n_assets"), F.lit(0)).cast("long").alias("n_assets")))


def publish_missed_changes(spark: SparkSession, root: str) -> DataFrame:
    """Publish payloads that failed imports left in the store, into a new store."""
    t = Tables(spark, root)
    return missed.publish_missed_changes(spark, t.asset_sources, t.snapshots, t.stored_objects, t.data_sets, t.revisions,
                                         t.revision_assets, fresh_dir(spark, "store"), AUDIT_AS_OF, RUN_ID)


def repair_store(spark: SparkSession, root: str) -> DataFrame:
    """Restore published payloads that the object store has lost, into a new store."""
    t = Tables(spark, root)
    return repair.repair_store(spark, t.revisions, t.revision_assets, t.stored_objects, t.snapshots,
                               fresh_dir(spark, "store"), RUN_ID)


def recall_bad_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Correct datasets whose newest revision holds invalid payloads, into a new store."""
    t = Tables(spark, root)
    return recall.recall_bad_revisions(spark, t.snapshots, t.data_sets, fresh_dir(spark, "store"), AUDIT_AS_OF, RUN_ID)


def observation_vintages(spark: SparkSession, root: str) -> DataFrame:
    """Write the history of all observations as a table, and read it back."""
    path = fresh_dir(spark, "vintages")
    vintages.observation_vintages(Tables(spark, root).snapshots).write.parquet(path)
    return spark.read.parquet(path)


def archive_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Archive the fetch log, compare the restored log with it, and list the archived payloads."""
    snaps = Tables(spark, root).snapshots
    path = fresh_dir(spark, "archive")
    archive.archive(spark, snaps, path, RUN_ID)
    lost = archive.differences(archive.restore(spark, path), snaps).count()
    if lost:
        raise ValueError(f"{lost} fetches are not restored as they were")
    return archive.contents(spark, path)


def replay_weekly_runs(spark: SparkSession, root: str) -> DataFrame:
    return replay.replay_weekly_runs(Tables(spark, root).snapshots)


def reclaimable_payloads(spark: SparkSession, root: str) -> DataFrame:
    return replay.reclaimable_payloads(Tables(spark, root).snapshots, KEEP_FROM)


# Streams

def change_stream(spark: SparkSession, root: str) -> DataFrame:
    path = fresh_dir(spark, "change_stream")
    stream = runner.read_table_stream(spark, root, "snapshots")
    runner.run_to_parquet(change_stream_op.change_stream(stream), f"{path}/out", f"{path}/checkpoint")
    return spark.read.parquet(f"{path}/out")


def fetch_failure_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    path = fresh_dir(spark, "failure_alerts")
    stream = runner.read_table_stream(spark, root, "snapshots")
    runner.run_to_parquet(alerts.fetch_failure_alerts(stream), f"{path}/out", f"{path}/checkpoint")
    return spark.read.parquet(f"{path}/out")


def ingest_volume_stream(spark: SparkSession, root: str) -> DataFrame:
    path = fresh_dir(spark, "ingest_volume")
    stream = runner.read_table_stream(spark, root, "snapshots")
    sink = volume.VolumeTableWriter(spark, f"{path}/table")
    runner.run_foreach_batch(volume.fetch_sizes(stream), sink, f"{path}/checkpoint")
    return volume.current_volume(spark, f"{path}/table")


def import_status_stream(spark: SparkSession, root: str) -> DataFrame:
    path = fresh_dir(spark, "import_status")
    stream = runner.read_table_stream(spark, root, "import_job_events")
    sink = import_stream.StatusTableWriter(spark, f"{path}/table")
    runner.run_foreach_batch(import_stream.job_end_updates(stream), sink, f"{path}/checkpoint", "update")
    return import_stream.current_status(spark, f"{path}/table")


def overdue_change_sets_stream(spark: SparkSession, root: str) -> DataFrame:
    revisions, receipts = (runner.read_table_stream(spark, root, name) for name in ("revisions", "change_set_receipts"))
    return overdue.overdue_change_sets(spark, revisions, receipts, Tables(spark, root).data_sets, fresh_dir(spark, "overdue"))


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    path = fresh_dir(spark, "incremental_refresh")
    stream = runner.read_table_stream(spark, root, "snapshots")
    handler = incremental.RefreshBatch(spark, f"{path}/store", Tables(spark, root).data_sets)
    runner.run_foreach_batch(stream, handler, f"{path}/checkpoint")
    return incremental.key_versions(spark, f"{path}/store")


# Checking SQL of the jobs whose parameters are fixed above (DuckDB timestamp literals).
_REPORT_AS_OF_SQL = "2026-07-01 00:00:00+00"
_AUDIT_AS_OF_SQL = "2027-02-01 00:00:00+00"
STUCK_REVISIONS_SQL = revisions.stuck_revisions_sql(_AUDIT_AS_OF_SQL)
INITIAL_PUBLICATION_SQL = publishing.initial_publication_sql(_AUDIT_AS_OF_SQL)
LATEST_GOOD_SNAPSHOT_SQL = health.latest_good_snapshot_sql(_REPORT_AS_OF_SQL)
SOURCE_FRESHNESS_SQL = health.source_freshness_sql(_REPORT_AS_OF_SQL)
STALE_SOURCES_SQL = health.stale_sources_sql(_REPORT_AS_OF_SQL, STALE_DAYS)


# Drift between sources and publication

def publish_backlog(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return drift.publish_backlog(t.data_sets, t.snapshots, t.revisions)


def header_changes(spark: SparkSession, root: str) -> DataFrame:
    return drift.header_changes(Tables(spark, root).snapshots)


def fetch_digest_log(spark: SparkSession, root: str) -> DataFrame:
    """Write the digest log of the fetch log (one row per fetch, no payloads) and return it as read back."""
    log = fetch_log.digest_log(Tables(spark, root).snapshots)
    path = fresh_dir(spark, "fetch_digest_log")
    log.write.mode("overwrite").parquet(path)
    return spark.read.schema(log.schema).parquet(path)
