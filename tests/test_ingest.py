"""One run from URL to revision, the payload archive and the rolled-forward state."""

import os

import pytest

from tests import brute
from tests.rows import snapshot, snapshots_df, table, ts
from tidemark.plans import archive, ingest, state, store


@pytest.fixture
def run(spark, workdir):
    """Three datasets: ``d1`` with two files, ``d2`` with a missing one, ``d3`` and ``d3/dataset/x`` with one key."""
    base = f"{workdir.replace('file:', '')}/files"
    os.makedirs(base)
    for name, body in {"a": b"DATE,X\r\n2020-01-01,1\r\n", "b": b"", "c": b"\xff"}.items():
        with open(f"{base}/{name}", "wb") as file:
            file.write(body)
    sources = [(1, "d1", "a", "a"), (2, "d1", "b", "b"), (3, "d2", "a", "a"), (4, "d2", "b", "missing"),
               (5, "d3", "x/y/dataset/z", "c"), (6, "d3/dataset/y", "z", "c")]
    sources = table(spark, "asset_sources", [(i, d, a, "b", f"file://{base}/{f}", "M", ts()) for i, d, a, f in sources])
    names = ["d1", "d2", "d3", "d3/dataset/y"]
    settings = table(spark, "data_sets", [(d, "b", f"arn:x:data-sets/{d[:2]}", "p", None, None, ts()) for d in names])
    nothing = table(spark, "stored_objects", [])
    products = table(spark, "products", [("p", "p@1", "DataProduct@1.0", None)])

    def start(run_id, root=f"{workdir}/store"):
        rows = ingest.fetch_and_publish(spark, sources, settings, nothing, products, root, ts(run_id), run_id, backoff_s=0.0)
        return {r.dataset_name: tuple(r)[1:] for r in rows.collect()}
    return base, f"{workdir}/store", start


def test_run_from_url_to_revision(spark, run):
    base, root, start = run
    assert start(1) == {"d1": (2, 2, 0, True, "Revision Updates v2025-01-04"), "d2": (2, 1, 1, False, None),
                        "d3": (1, 0, 1, False, None), "d3/dataset/y": (1, 0, 1, False, None)}, "one key in two datasets fails both"
    written = {r.object_key: bytes(r.content) for r in store.read(spark, root, "objects").filter("dataset_name = 'd1'").collect()}
    assert written == {"d1/dataset/a.csv": b"DATE,X\r\n2020-01-01,1\r\n", "d1/dataset/b.csv": b""}
    assert store.read(spark, root, "change_sets").count() == 1
    assert not any(revised for *_, revised, _ in start(2).values()), "the same files give no second revision"


def test_run_goes_on_with_its_downloads(spark, run):
    base, root, start = run
    first = start(1)
    with open(f"{base}/a", "wb") as file:
        file.write(b"changed since")
    assert start(1) == first
    digests = {r.md5 for r in store.read(spark, root, "objects").filter("object_key = 'd1/dataset/a.csv'").collect()}
    assert digests == {brute.md5(b"DATE,X\r\n2020-01-01,1\r\n")}
    assert start(2)["d1"][1:4] == (1, 0, True), "the next run sees the change"


def log_rows():
    rows = [snapshot(1, 1, b"a\r\n", 0), snapshot(2, 1, b"a\r\n", 7), snapshot(3, 2, None, 7, asset="x"), snapshot(4, 2, b"", 8, asset="x"),
            snapshot(5, 1, b"a\n", 40), snapshot(6, 3, b"a\r\n", 41, dataset="other"), snapshot(7, 1, b"late", 3, landed_days=42)]
    return rows + rows[:3]


def archived(spark, root):
    return sorted(tuple(r) for r in archive.contents(spark, root).collect())


def test_archive_restores_the_log(spark, workdir):
    log = snapshots_df(spark, log_rows())
    for _ in range(2):
        archive.archive(spark, log, f"{workdir}/whole", 1)
        assert archive.differences(archive.restore(spark, f"{workdir}/whole"), log).count() == 0
    archive.archive(spark, log, f"{workdir}/whole", 2)
    assert archive.payloads(spark, f"{workdir}/whole").count() == 4 and archive.fetches(spark, f"{workdir}/whole").count() == 7
    parts = [log.filter("fetch_id < 5"), log.filter("fetch_id > 3")]
    for name, order in {"forth": (0, 1), "back": (1, 0)}.items():
        for run_id in order:
            archive.archive(spark, parts[run_id], f"{workdir}/{name}", run_id)
        assert archived(spark, f"{workdir}/{name}") == archived(spark, f"{workdir}/whole")
        assert archive.payloads(spark, f"{workdir}/{name}").count() == 4
    changed = snapshots_df(spark, [snapshot(1, 1, b"a\n", 0)])
    assert [r.fetch_id for r in archive.differences(changed, log.filter("fetch_id = 1")).collect()] == [1]


def test_state_is_rolled_forward(spark, workdir):
    log = snapshots_df(spark, log_rows())
    landing, root = f"{workdir}/landing", f"{workdir}/state"
    months = {"2025-01-01": log.filter("landed_at < '2025-02-01'"), "2025-02-01": log.filter("landed_at >= '2025-02-01'")}
    for month, rows in months.items():
        rows.write.parquet(f"{landing}/landed_month={month}")
    got = {r.object_key: (r.fetch_id, r.md5, r.n_fetches, str(r.changed_month))
           for r in state.roll_forward_months(spark, landing, root).collect()}
    assert got == {"ds/dataset/ds.csv": (5, brute.md5(b"a\n"), 4, "2025-02-01"), "ds/dataset/x.csv": (4, brute.md5(b""), 1, "2025-01-01"),
                   "other/dataset/other.csv": (6, brute.md5(b"a\r\n"), 1, "2025-02-01")}
    again = state.roll_forward(spark, months["2025-02-01"], root, 20250201, "2025-02-01")
    assert again is None and {r.object_key: r.n_fetches for r in state.state(spark, root).collect()}["ds/dataset/ds.csv"] == 4
    # A step that never became complete is not read.
    months["2025-02-01"].limit(0).write.parquet(f"{root}/step=20250301/_temporary")
    assert state.steps_done(spark, root) == [20250101, 20250201]
