"""Physical plans: JVM-only evaluation, payloads kept out of shuffles, filters and columns pushed to the scan."""

import pytest

from tidemark import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")
JVM_ONLY = ["asset_keys", "validate_data_sets", "content_md5", "multipart_etag", "verify_etags", "detect_changes",
            "change_summary", "select_revision_assets", "batch_assets", "current_manifest", "latest_revision",
            "import_status", "run_outcomes", "product_link_check", "replay_weekly_runs", "payload_validation",
            "weekly_ingest_volume", "near_duplicate_series"]


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan]


@pytest.mark.parametrize("name", ["detect_changes", "change_summary", "select_revision_assets", "batch_assets",
                                  "weekly_ingest_volume", "fetch_health", "replay_weekly_runs"])
def test_payloads_stay_out_of_shuffles(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    exchanges = [line for line in plan.split("\n") if "Exchange" in line]
    assert exchanges and not any("content" in line for line in exchanges)


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = _plan(jobs.current_manifest(spark, sf001))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    revisions_scan = [s for s in scans if "finalized" in s][0]
    assert "PushedFilters: [IsNotNull(finalized), EqualTo(finalized,true)" in revisions_scan
    assert "comment" not in revisions_scan and "revision_arn" not in revisions_scan
