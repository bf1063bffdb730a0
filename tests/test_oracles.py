"""Every query with checking SQL returns exactly the rows the SQL states, at sf0.01."""

import pytest

from tests.oracle import compare, duck
from tidemark import jobs
from tidemark.operators import catalog, changes, drift, fetch_log, fingerprint, health, imports, payloads, publishing, revisions, stats
from tidemark.plans import archive, replay
from tidemark.streaming import alerts, change_stream, incremental, overdue, volume

CASES = {
    "asset_keys": (jobs.asset_keys, catalog.ASSET_KEYS_SQL),
    "validate_data_sets": (jobs.validate_data_sets, catalog.VALIDATE_DATA_SETS_SQL),
    "key_collisions": (jobs.key_collisions, catalog.KEY_COLLISIONS_SQL),
    "shared_source_urls": (jobs.shared_source_urls, catalog.SHARED_SOURCE_URLS_SQL),
    "product_link_check": (jobs.product_link_check, catalog.PRODUCT_LINK_CHECK_SQL),
    "content_md5": (jobs.content_md5, fingerprint.CONTENT_MD5_SQL),
    "multipart_etag": (jobs.multipart_etag, fingerprint.MULTIPART_ETAG_SQL),
    "verify_etags": (jobs.verify_etags, fingerprint.VERIFY_ETAGS_SQL),
    "detect_changes": (jobs.detect_changes, changes.DETECT_CHANGES_SQL),
    "change_summary": (jobs.change_summary, changes.CHANGE_SUMMARY_SQL),
    "select_revision_assets": (jobs.select_revision_assets, changes.SELECT_REVISION_ASSETS_SQL),
    "batch_assets": (jobs.batch_assets, changes.BATCH_ASSETS_SQL),
    "current_manifest": (jobs.current_manifest, revisions.CURRENT_MANIFEST_SQL),
    "latest_revision": (jobs.latest_revision, revisions.LATEST_REVISION_SQL),
    "revision_diff": (jobs.revision_diff, revisions.REVISION_DIFF_SQL),
    "revision_history_summary": (jobs.revision_history_summary, revisions.REVISION_HISTORY_SUMMARY_SQL),
    "stuck_revisions": (jobs.stuck_revisions, jobs.STUCK_REVISIONS_SQL),
    "redundant_revisions": (jobs.redundant_revisions, revisions.REDUNDANT_REVISIONS_SQL),
    "comment_date_mismatch": (jobs.comment_date_mismatch, revisions.COMMENT_DATE_MISMATCH_SQL),
    "orphan_objects": (jobs.orphan_objects, revisions.ORPHAN_OBJECTS_SQL),
    "missing_objects": (jobs.missing_objects, revisions.MISSING_OBJECTS_SQL),
    "manifest_drift": (jobs.manifest_drift, revisions.MANIFEST_DRIFT_SQL),
    "publish_latency": (jobs.publish_latency, revisions.PUBLISH_LATENCY_SQL),
    "import_status": (jobs.import_status, imports.IMPORT_STATUS_SQL),
    "import_status_stream": (jobs.import_status_stream, imports.IMPORT_STATUS_SQL),
    "import_job_durations": (jobs.import_job_durations, imports.IMPORT_JOB_DURATIONS_SQL),
    "product_change_sets": (jobs.product_change_sets, publishing.PRODUCT_CHANGE_SETS_SQL),
    "run_outcomes": (jobs.run_outcomes, publishing.RUN_OUTCOMES_SQL),
    "unacknowledged_revisions": (jobs.unacknowledged_revisions, publishing.UNACKNOWLEDGED_REVISIONS_SQL),
    "dataset_status_board": (jobs.dataset_status_board, publishing.DATASET_STATUS_BOARD_SQL),
    "initial_publication": (jobs.initial_publication, jobs.INITIAL_PUBLICATION_SQL),
    "snapshot_dedup": (jobs.snapshot_dedup, health.SNAPSHOT_DEDUP_SQL),
    "fetch_health": (jobs.fetch_health, health.FETCH_HEALTH_SQL),
    "fetch_error_breakdown": (jobs.fetch_error_breakdown, health.FETCH_ERROR_BREAKDOWN_SQL),
    "failure_streaks": (jobs.failure_streaks, health.FAILURE_STREAKS_SQL),
    "late_snapshots": (jobs.late_snapshots, health.LATE_SNAPSHOTS_SQL),
    "latest_good_snapshot": (jobs.latest_good_snapshot, jobs.LATEST_GOOD_SNAPSHOT_SQL),
    "source_freshness": (jobs.source_freshness, jobs.SOURCE_FRESHNESS_SQL),
    "stale_sources": (jobs.stale_sources, jobs.STALE_SOURCES_SQL),
    "change_cadence": (jobs.change_cadence, health.CHANGE_CADENCE_SQL),
    "missed_fetch_weeks": (jobs.missed_fetch_weeks, health.MISSED_FETCH_WEEKS_SQL),
    "weekly_ingest_volume": (jobs.weekly_ingest_volume, health.WEEKLY_INGEST_VOLUME_SQL),
    "duplicate_payloads": (jobs.duplicate_payloads, health.DUPLICATE_PAYLOADS_SQL),
    "payload_size_stats": (jobs.payload_size_stats, stats.PAYLOAD_SIZE_STATS_SQL),
    "distinct_payloads": (jobs.distinct_payloads, stats.DISTINCT_PAYLOADS_SQL),
    "archive_payloads": (jobs.archive_payloads, archive.ARCHIVE_SQL),
    "overdue_change_sets_stream": (jobs.overdue_change_sets_stream, overdue.OVERDUE_CHANGE_SETS_SQL),
    "replay_weekly_runs": (jobs.replay_weekly_runs, replay.REPLAY_WEEKLY_RUNS_SQL),
    "payload_validation": (jobs.payload_validation, payloads.PAYLOAD_VALIDATION_SQL),
    "latest_observations": (jobs.latest_observations, payloads.LATEST_OBSERVATIONS_SQL),
    "missing_value_report": (jobs.missing_value_report, payloads.MISSING_VALUE_REPORT_SQL),
    "first_release_values": (jobs.first_release_values, payloads.FIRST_RELEASE_VALUES_SQL),
    "observation_restatements": (jobs.observation_restatements, payloads.OBSERVATION_RESTATEMENTS_SQL),
    "series_calendar_check": (jobs.series_calendar_check, payloads.SERIES_CALENDAR_CHECK_SQL),
    "change_stream": (jobs.change_stream, change_stream.CHANGE_STREAM_SQL),
    "fetch_failure_alerts_stream": (jobs.fetch_failure_alerts_stream, alerts.FETCH_FAILURE_ALERTS_SQL),
    "incremental_refresh": (jobs.incremental_refresh, incremental.INCREMENTAL_REFRESH_SQL),
    "ingest_volume_stream": (jobs.ingest_volume_stream, volume.INGEST_VOLUME_STREAM_SQL),
    "publish_backlog": (jobs.publish_backlog, drift.PUBLISH_BACKLOG_SQL),
    "header_changes": (jobs.header_changes, drift.HEADER_CHANGES_SQL),
    "fetch_digest_log": (jobs.fetch_digest_log, fetch_log.DIGEST_LOG_SQL),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_checking_sql(spark, sf001, con, name):
    job, sql = CASES[name]
    ok, message = compare(job(spark, sf001), sql, con)
    assert ok, message
