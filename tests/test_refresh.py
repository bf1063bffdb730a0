"""The refresh commit protocol: reruns, interruption and the published store."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from tests.rows import UTC, snapshot, snapshots_df, table, ts
from tidemark.plans import refresh, store

RUN_AT = dt.datetime(2025, 1, 10, 12, tzinfo=UTC)


def _inputs(spark):
    snaps = [
        snapshot(1, 1, b"DATE,X\n2020-01-01,1\n", days=5, dataset="d1", asset="a"),
        snapshot(2, 2, b"DATE,X\n2020-01-01,2\n", days=5, dataset="d1", asset="b"),
        snapshot(3, 3, b"same", days=5, dataset="d2", asset="a"),
        snapshot(4, 4, None, days=5, dataset="d3", asset="a"),
        snapshot(5, 5, b"new", days=5, dataset="d3", asset="b"),
        snapshot(6, 6, b"x", days=5, dataset="d4", asset="Total SA"),
        snapshot(7, 7, b"y", days=5, dataset="d4", asset="total_sa"),
        snapshot(8, 1, b"older", days=4, dataset="d1", asset="a"),
        snapshot(9, 8, b"bad settings", days=5, dataset="d5", asset="a"),
        snapshot(10, 9, b"one", days=5, dataset="d6", asset="x/dataset/z"),
        snapshot(11, 10, b"two", days=5, dataset="d6/dataset", asset="z"),
    ]
    stored = [("d1/dataset/a.csv", "b", '"' + hashlib.md5(b"old").hexdigest() + '"', 3, ts()),
              ("d1/dataset/b.csv", "b", '"' + hashlib.md5(b"DATE,X\n2020-01-01,2\n").hexdigest() + '"', 3, ts()),
              ("d2/dataset/a.csv", "b", '"' + hashlib.md5(b"same").hexdigest() + '"', 4, ts())]
    ds = [(d, "b", f"arn:x:data-sets/{d}", "prod-1" if d == "d1" else "blank", None, None, ts())
          for d in ("d1", "d2", "d3", "d4", "d6", "d6/dataset")] + [("d5", "", "noslash", "", None, None, ts())]
    products = [("prod-1", "prod-1@1", "DataProduct@1.0", None)]
    return (snapshots_df(spark, snaps + [snaps[0]]), table(spark, "stored_objects", stored),
            table(spark, "data_sets", ds), table(spark, "products", products))


def _state(spark, root):
    objects = sorted((r.object_key, r.md5, r.run_id) for r in store.read(spark, root, "objects").collect())
    assets = sorted((r.revision_id, r.object_key, r.etag) for r in store.visible_revision_assets(spark, root).collect())
    revs = sorted((r.dataset_name, r.revision_id, r.comment, r.finalized) for r in store.visible_revisions(spark, root).collect())
    return objects, assets, revs


def test_refresh_commits_changed_datasets_only(spark, workdir):
    snaps, stored, ds, products = _inputs(spark)
    summary = {r.dataset_name: r for r in refresh.refresh(spark, snaps, stored, ds, products, workdir, RUN_AT, 1).collect()}
    assert (summary["d1"].n_assets, summary["d1"].n_changed, summary["d1"].needs_revision) == (2, 1, True)
    assert summary["d1"].n_import_jobs == 1
    assert not summary["d2"].needs_revision and summary["d2"].n_changed == 0
    assert summary["d3"].n_failed == 1 and not summary["d3"].needs_revision
    assert summary["d4"].n_failed == 2, "two sources on one key are both failed"
    assert (summary["d6"].n_failed, summary["d6/dataset"].n_failed) == (1, 1), "also when they belong to two datasets"
    assert summary["d5"].n_changed == 1 and not summary["d5"].needs_revision, "invalid settings block the revision"
    objects, assets, revs = _state(spark, workdir)
    assert [r[0] for r in revs] == ["d1"]
    assert revs[0][2] == "Revision Updates v2025-01-10" and revs[0][3]
    assert len(assets) == 2
    outbox = store.read(spark, workdir, "change_sets").collect()
    assert [r.details for r in outbox] == [
        '{"DataSetArn":"arn:x:data-sets/d1","RevisionArns":["arn:x:data-sets/d1/revisions/' + revs[0][1] + '"]}']


def test_second_run_commits_nothing(spark, workdir):
    snaps, stored, ds, products = _inputs(spark)
    refresh.refresh(spark, snaps, stored, ds, products, workdir, RUN_AT, 1)
    again = refresh.refresh(spark, snaps, stored, ds, products, workdir, RUN_AT, 2).collect()
    assert not any(r.needs_revision for r in again)
    assert store.read(spark, workdir, "revisions").filter(F.col("run_id") == 2).count() == 0


def test_rerun_of_same_run_gives_same_rows(spark, workdir):
    snaps, stored, ds, products = _inputs(spark)
    refresh.refresh(spark, snaps, stored, ds, products, workdir, RUN_AT, 1)
    first = _state(spark, workdir)
    refresh.refresh(spark, snaps, stored, ds, products, workdir, RUN_AT, 1)
    assert _state(spark, workdir) == first


def test_interrupted_run_resumes_to_uninterrupted_state(spark, workdir):
    snaps, stored, ds, products = _inputs(spark)
    other = workdir + "_clean"
    refresh.refresh(spark, snaps, stored, ds, products, other, RUN_AT, 1)
    refresh.refresh(spark, snaps, stored, ds, products, workdir, RUN_AT, 1, stop_before_revisions=True)
    assert store.visible_revision_assets(spark, workdir).count() == 0, "assets stay invisible without their revision"
    assert [r.run_id for r in store.unfinished_runs(spark, workdir).collect()] == [1]
    refresh.refresh(spark, snaps, stored, ds, products, workdir, RUN_AT, 1)
    assert _state(spark, workdir) == _state(spark, other)
    assert store.unfinished_runs(spark, workdir).count() == 0


def test_written_objects_are_byte_identical(spark, workdir):
    snaps, stored, ds, products = _inputs(spark)
    refresh.refresh(spark, snaps, stored, ds, products, workdir, RUN_AT, 1)
    written = {r.object_key: bytes(r.content) for r in store.read(spark, workdir, "objects").collect()}
    assert written["d1/dataset/a.csv"] == b"DATE,X\n2020-01-01,1\n"
    assert "d2/dataset/a.csv" not in written


def test_failed_publish_is_retried_next_run(spark, workdir):
    snaps, stored, ds, products = _inputs(spark)
    refresh.refresh(spark, snaps, stored, ds, products, workdir, RUN_AT, 1, stop_before_revisions=True)
    retry = {r.dataset_name: r for r in refresh.refresh(spark, snaps, stored, ds, products, workdir, RUN_AT, 2).collect()}
    assert retry["d1"].needs_revision, "payloads of an uncommitted run do not count as published"


def test_rerun_without_rows_leaves_nothing_of_the_first_attempt(spark, workdir):
    snaps, stored, ds, products = _inputs(spark)
    refresh.refresh(spark, snaps, stored, ds, products, workdir, RUN_AT, 1, stop_before_revisions=True)
    refresh.refresh(spark, snaps.limit(0), stored, ds, products, workdir, RUN_AT, 1)
    assert _state(spark, workdir) == ([], [], [])
    assert store.read(spark, workdir, "revision_assets").count() == 0
