"""First publication and quarantine write what they promise."""

import datetime as dt
import hashlib

from tests.rows import UTC, snapshot, snapshots_df, table, ts
from tidemark.operators import payloads, publishing
from tidemark.plans import initial, store

AS_OF = dt.datetime(2025, 2, 1, tzinfo=UTC)


def test_initial_publication_commits_publishable_datasets(spark, workdir):
    ds = table(spark, "data_sets", [
        ("fresh", "b", "arn:x:data-sets/fresh", "prod-1", None, None, ts()),
        ("unready", "b", "arn:x:data-sets/unready", "prod-1", None, None, ts()),
        ("clash", "b", "arn:x:data-sets/clash", "prod-1", None, None, ts()),
        ("old", "b", "arn:x:data-sets/old", "prod-1", None, None, ts())])
    sources = table(spark, "asset_sources", [
        (1, "fresh", "x", "b", "u1", "M", ts()), (2, "fresh", "y", "b", "u2", "M", ts()),
        (3, "unready", "x", "b", "u3", "M", ts()), (4, "unready", "y", "b", "u4", "M", ts()),
        (5, "clash", "Total SA", "b", "u5", "M", ts()), (6, "clash", "total_sa", "b", "u6", "M", ts()),
        (7, "old", "x", "b", "u7", "M", ts())])
    snaps = snapshots_df(spark, [
        snapshot(1, 1, b"one", days=1, dataset="fresh", asset="x"), snapshot(2, 2, b"two", days=2, dataset="fresh", asset="y"),
        snapshot(3, 2, b"two-later", days=40, dataset="fresh", asset="y"),
        snapshot(4, 3, b"three", days=1, dataset="unready", asset="x"), snapshot(5, 4, None, days=1, dataset="unready", asset="y"),
        snapshot(6, 5, b"a", days=1, dataset="clash", asset="Total SA"), snapshot(7, 6, b"b", days=1, dataset="clash", asset="total_sa"),
        snapshot(8, 7, b"old", days=1, dataset="old", asset="x")])
    revs = table(spark, "revisions", [("r0", "old", "arn", None, True, ts(), None)])
    report = {r.dataset_name: r for r in
              publishing.initial_publication(ds, sources, snaps, revs, AS_OF).collect()}
    assert set(report) == {"fresh", "unready", "clash"}
    assert report["fresh"].publishable and report["fresh"].n_import_jobs == 1
    assert (report["unready"].n_ready, report["unready"].publishable) == (1, False)
    assert (report["clash"].n_keys, report["clash"].publishable) == (1, False)
    newest = initial.publish_initial(spark, publishing.initial_publication(ds, sources, snaps, revs, AS_OF), sources,
                                     snaps, ds, workdir, AS_OF, 1).collect()
    assert [(r.dataset_name, r.finalized, r.ok) for r in newest] == [("fresh", True, True)]
    assets = sorted((r.object_key, r.etag) for r in store.visible_revision_assets(spark, workdir).collect())
    assert assets == [("fresh/dataset/x.csv", '"' + hashlib.md5(b"one").hexdigest() + '"'),
                      ("fresh/dataset/y.csv", '"' + hashlib.md5(b"two").hexdigest() + '"')]
    objects = {r.object_key: bytes(r.content) for r in store.read(spark, workdir, "objects").collect()}
    assert objects == {"fresh/dataset/x.csv": b"one", "fresh/dataset/y.csv": b"two"}


def test_quarantine_holds_invalid_payloads_untouched(spark):
    bodies = [b"DATE,X\n2020-01-01,1\n", b"<html>oops</html>", b"", b"DATE,X\n2020-01-01,1\n2020-01-01,2\n"]
    snaps = snapshots_df(spark, [snapshot(i + 1, i + 1, b) for i, b in enumerate(bodies)] + [snapshot(2, 2, bodies[1])])
    rows = sorted((r.fetch_id, r.reason, bytes(r.content)) for r in payloads.quarantine(snaps).collect())
    assert rows == [(2, "bad_header", bodies[1]), (3, "empty", b""), (4, "dates_not_increasing", bodies[3])]
