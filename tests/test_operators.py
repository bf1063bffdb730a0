"""Operators on small invented tables: boundaries, odd rows and brute-force checks."""

import datetime as dt
import hashlib
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from tests import brute
from tests.rows import UTC, snapshot, snapshots_df, table, ts
from tidemark.operators import catalog, changes, drift, fetch_log, health, imports, publishing, revisions, stats
from tidemark.plans import replay
from tidemark.sources.tables import Tables


def test_validate_boundaries(spark):
    rows = [
        ("n" * 53, "b", "arn:x:data-sets/abc/def", "prod-1", "p" * 72, None, ts()),
        ("n" * 54, "b", "arn:x:data-sets/abc", "blank", "p" * 73, None, ts()),
        ("", "", "noslash", "", None, None, ts()),
        ("x", None, "arn:x:data-sets/", None, None, None, ts()),
    ]
    out = {r.dataset_name: r for r in catalog.validate_data_sets(table(spark, "data_sets", rows)).collect()}
    assert out["n" * 53].is_valid and out["n" * 53].dataset_id == "abc/def"
    assert out["n" * 54].violations == ["dataset_name_too_long", "product_name_too_long"]
    assert out[""].dataset_id is None
    assert out[""].violations == ["empty_bucket", "empty_dataset_name", "bad_dataset_arn", "empty_product_id"]
    assert out["x"].violations == ["empty_bucket", "bad_dataset_arn", "empty_product_id"]


def test_batch_sizes(spark):
    for n, sizes in [(0, []), (1, [1]), (100, [100]), (101, [100, 1]), (250, [100, 100, 50])]:
        assets = spark.createDataFrame([("d", i, f"d/dataset/{i:05d}.csv") for i in range(n)],
                                       "dataset_name string, source_id long, object_key string")
        rows = changes.batch_numbers(assets).collect()
        counts = {}
        for r in rows:
            counts[r.job_num] = counts.get(r.job_num, 0) + 1
            assert r.total_jobs == len(sizes)
        assert [counts[k] for k in sorted(counts)] == sizes


def test_rank_is_consecutive_for_a_hot_group(spark):
    hot = [("hot", i, f"k{i:06d}") for i in range(5000)]
    cold = [(f"c{i}", i, "k") for i in range(20)]
    df = spark.createDataFrame(hot + cold, "dataset_name string, source_id long, object_key string").repartition(16)
    ranked = changes.batch_numbers(df).filter(F.col("dataset_name") == "hot").select("object_key", "rank").collect()
    by_key = sorted(ranked, key=lambda r: r.object_key)
    assert [r["rank"] for r in by_key] == list(range(1, 5001))


def test_revision_asset_selection(spark):
    snaps = [snapshot(1, 1, b"a", dataset="one", asset="x"), snapshot(2, 2, b"b", dataset="one", asset="y"),
             snapshot(3, 3, b"c", dataset="one", asset="z"),
             snapshot(4, 4, b"a", dataset="two", asset="x"), snapshot(5, 5, b"b", dataset="two", asset="y"),
             snapshot(6, 6, b"c", dataset="two", asset="z")]
    tag = lambda b: '"' + hashlib.md5(b).hexdigest() + '"'
    stored = [(f"{d}/dataset/{k}.csv", "b", tag(v), 1, ts()) for d in ("one", "two")
              for k, v in (("x", b"a"), ("y", b"b"), ("z", b"c"))]
    stored[0] = ("one/dataset/x.csv", "b", tag(b"old"), 1, ts())
    out = changes.select_revision_assets(snapshots_df(spark, snaps), table(spark, "stored_objects", stored)).collect()
    assert sorted((r.dataset_name, r.status) for r in out) == [("one", "modified"), ("one", "unchanged"),
                                                               ("one", "unchanged")]


def test_latest_revision_newer_unfinalized_is_not_ok(spark):
    ds = table(spark, "data_sets", [("d", "b", "arn/x", "p", None, None, ts()), ("e", "b", "arn/y", "p", None, None, ts())])
    revs = table(spark, "revisions", [("r1", "d", "a1", None, True, ts(0), None), ("r2", "d", "a2", None, False, ts(1), None)])
    out = {r.dataset_name: r for r in revisions.latest_revision(ds, revs).collect()}
    assert (out["d"].revision_id, out["d"].finalized, out["d"].ok) == ("r2", False, False)
    assert (out["e"].revision_id, out["e"].ok) == (None, False)


def test_import_status_rules(spark):
    ev = [
        (1, "r1", "j1", 1, "WAITING", None, ts()), (2, "r1", "j1", 3, "COMPLETED", None, ts()),
        (3, "r1", "j1", 2, "ERROR", "[]", ts()), (3, "r1", "j1", 2, "ERROR", "[]", ts()),
        (4, "r2", "j2", 1, "COMPLETED", None, ts()), (5, "r2", "j2", 2, "ERROR", "[]", ts()),
        (6, "r2", "j3", 1, "TIMED_OUT", None, ts()), (7, "r3", "j4", 1, "completed", None, ts()),
        (8, "r4", "j5", 1, "COMPLETED", None, ts()),
    ]
    out = {r.revision_id: r for r in imports.import_status(table(spark, "import_job_events", ev)).collect()}
    assert out["r1"].state == "failed" and out["r1"].n_failed == 1
    assert (out["r2"].n_completed, out["r2"].n_pending, out["r2"].state) == (1, 1, "pending")
    assert out["r3"].state == "pending"
    assert out["r4"].state == "complete"


def test_redundant_revisions_multiset(spark):
    revs = table(spark, "revisions", [(f"r{i}", "d", "a", None, True, ts(i), None) for i in range(4)])
    assets = [("a1", "r0", "b", "k", '"x"', 1, ts()), ("a2", "r0", "b", "k", '"x"', 1, ts()),
              ("a3", "r1", "b", "k", "x", 1, ts()),
              ("a4", "r2", "b", "k", '"x"', 1, ts()), ("a5", "r2", "b", "k", '"x"', 1, ts())]
    out = revisions.redundant_revisions(revs, table(spark, "revision_assets", assets)).collect()
    # r1 has one copy where r0 has two; r2 differs from r1; r3 is empty and r2 is not.
    assert out == []
    revs2 = table(spark, "revisions", [("r0", "d", "a", None, True, ts(0), None), ("r1", "d", "a", None, True, ts(1), None)])
    out2 = revisions.redundant_revisions(revs2, table(spark, "revision_assets", [])).collect()
    assert [(r.revision_id, r.n_assets) for r in out2] == [("r1", 0)]


def test_payload_size_stats_nearest_rank(spark):
    sizes = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 10, 100]
    snaps = [snapshot(i, i, b"x" * s) for i, s in enumerate(sizes)]
    row = stats.payload_size_stats(snapshots_df(spark, snaps)).first()
    ordered = sorted(sizes)
    assert row.p50_size == ordered[math.ceil(0.5 * len(sizes)) - 1]
    assert row.p95_size == ordered[math.ceil(0.95 * len(sizes)) - 1]


def _replay_brute_force(rows):
    """Sequential replay with a dict store: the definition, run by run."""
    first = dt.datetime(2025, 1, 3, 12, tzinfo=UTC)
    last = max(r[6] for r in rows)
    store, out, run = {}, [], first
    while True:
        fetches = {}
        for r in rows:
            if run - dt.timedelta(days=7) < r[6] <= run:
                prev = fetches.get(r[1])
                if prev is None or (r[6], r[0]) > (prev[6], prev[0]):
                    fetches[r[1]] = r
        by_ds, uses = {}, Counter()
        for r in fetches.values():
            key = (r[4], brute.object_key(r[2], r[3]))
            uses[key] += 1
            by_ds.setdefault(r[2], []).append((key, r))
        for ds, keyed in by_ds.items():
            fs = [r for _, r in keyed]
            failed = any(r[11] is None or uses[k] > 1 for k, r in keyed)
            changed = [(k, r) for k, r in keyed if r[11] is not None and store.get(k) != r[11]]
            if not failed and changed:
                for k, r in changed:
                    store[k] = r[11]
                out.append((run, ds, len(fs), len(changed)))
        if run >= last:
            break
        run += dt.timedelta(days=7)
    return sorted(out)


def test_replay_matches_sequential_definition(spark):
    rng = random.Random(3)
    rows, fid = [], 0
    for week in range(30):
        for source, ds in [(1, "d1"), (2, "d1"), (3, "d2"), (4, "d3"), (5, "d3"), (6, "d4"), (7, "d4/dataset")]:
            if rng.random() < 0.15:
                continue
            fid += 1
            content = None if rng.random() < 0.1 else bytes([rng.randrange(3)])
            asset = "same" if source in (4, 5) and week % 7 == 0 else f"a{source}"
            if week % 3 == 0 and source > 5:  # two datasets that map to one key
                asset = {6: "x/dataset/z", 7: "z"}[source]
            rows.append(snapshot(fid, source, content, days=week * 7 + rng.random(), dataset=ds, asset=asset))
        if week % 5 == 0:
            fid += 1
            rows.append(snapshot(fid, 1, bytes([rng.randrange(3)]), days=week * 7 + 2.5, dataset="d1", asset="a1"))
    got = sorted((r.run_at.replace(tzinfo=UTC), r.dataset_name, r.n_assets, r.n_changed)
                 for r in replay.replay_weekly_runs(snapshots_df(spark, rows)).collect())
    want = _replay_brute_force(rows)
    assert got == [(a.replace(tzinfo=UTC), b, c, d) for a, b, c, d in want]


def test_header_changes_ignore_error_pages(spark):
    rows = [snapshot(1, 1, b"DATE,ABC\n2020-01-01,1\n", days=0),
            snapshot(2, 1, b"<html>maintenance</html>", days=7),
            snapshot(3, 1, b"DATE,ABC\r\n2020-01-01,1\r\n", days=14),
            snapshot(4, 1, b"\xef\xbb\xbfobservation_date,ABC_SA\n2020-01-01,1\n", days=21),
            snapshot(5, 2, b"DATE,X\n2020-01-01,1\n", days=0)]
    out = [(r.fetch_id, r.prev_fetch_id, r.old_header, r.new_header)
           for r in drift.header_changes(snapshots_df(spark, rows)).collect()]
    assert out == [(4, 3, "DATE,ABC", "observation_date,ABC_SA")]


def test_metadata_reports_agree_on_the_digest_log(spark, sf001, workdir):
    """Reports fed the written digest log equal the reports over raw snapshots, without reading a payload."""
    t = Tables(spark, sf001)
    fetch_log.digest_log(t.snapshots).write.parquet(workdir)
    log = spark.read.parquet(workdir)
    as_of = dt.datetime(2026, 7, 1, tzinfo=UTC)
    reports = [
        lambda s: changes.detect_changes(s, t.stored_objects),
        lambda s: changes.change_summary(s, t.stored_objects),
        health.fetch_health, health.failure_streaks, health.change_cadence, health.weekly_ingest_volume,
        health.missed_fetch_weeks, health.duplicate_payloads, health.late_snapshots,
        lambda s: health.source_freshness(t.asset_sources, s, as_of),
        lambda s: publishing.dataset_status_board(t.data_sets, t.asset_sources, s, t.revisions,
                                                  t.import_job_events, t.change_set_receipts),
        stats.distinct_payloads, stats.payload_size_stats,
    ]
    for report in reports:
        direct = sorted(map(tuple, report(t.snapshots).collect()), key=str)
        via_log = report(log)
        assert "content" not in via_log._jdf.queryExecution().optimizedPlan().toString()
        assert sorted(map(tuple, via_log.collect()), key=str) == direct
