"""Streaming operators fed file by file, with a restart after every file."""

import hashlib

import duckdb


from tests.rows import snapshot, snapshots_df, table, ts
from tidemark.operators import imports
from tidemark.streaming import alerts, change_stream, import_status, incremental, offsets, overdue, runner, volume


def _land(spark, rows, folder, name, make=snapshots_df):
    make(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _run_in_parts(spark, parts, workdir, build, table_name="snapshots", make=snapshots_df, mode="append", sink=None):
    """Land each part as a new file and run the query to completion after each, restarting every time."""
    source = f"{workdir}/landing"
    for i, rows in enumerate(parts):
        _land(spark, rows, source, f"part-{i:03d}", make)
        stream = runner.read_stream(spark, f"{source}/*", table_name)
        if sink is None:
            runner.run_to_parquet(build(stream), f"{workdir}/out", f"{workdir}/checkpoint", mode)
        else:
            runner.run_foreach_batch(build(stream), sink, f"{workdir}/checkpoint", mode)


def test_change_stream_across_restart(spark, workdir):
    a, b = b"A", b"B"
    first = [snapshot(1, 1, a, days=1, dataset="d", asset="k"), snapshot(2, 1, a, days=2, dataset="d", asset="k")]
    second = [snapshot(3, 1, a, days=3, dataset="d", asset="k"), snapshot(4, 1, b, days=4, dataset="d", asset="k"),
              snapshot(5, 1, a, days=5, dataset="d", asset="k"),
              snapshot(2, 1, a, days=2, dataset="d", asset="k"),  # a repeated delivery
              snapshot(6, 1, b, days=1.5, dataset="d", asset="k")]  # late: fetched before the newest taken row
    _run_in_parts(spark, [first, second], workdir, change_stream.change_stream)
    rows = sorted(spark.read.parquet(f"{workdir}/out").collect(), key=lambda r: r.fetch_id)
    assert [(r.fetch_id, r.status) for r in rows] == [(1, "new"), (4, "modified"), (5, "modified")]
    assert rows[0].md5 == hashlib.md5(a).hexdigest()


def test_failure_alert_once_per_outage(spark, workdir):
    rows = [snapshot(i, 7, None if i in (2, 3, 4, 5, 8, 9, 10) else b"ok", days=i) for i in range(1, 12)]
    _run_in_parts(spark, [rows[:3], rows[3:6] + [rows[2]], rows[6:]], workdir, alerts.fetch_failure_alerts)
    out = sorted((r.fetch_id, r.streak_started_at) for r in spark.read.parquet(f"{workdir}/out").collect())
    assert [o[0] for o in out] == [4, 10]
    assert out[0][1] == ts(2).replace(tzinfo=None) or out[0][1].replace(tzinfo=None) == ts(2).replace(tzinfo=None)


def test_import_status_stream_out_of_order(spark, workdir):
    events = [(1, "r1", "j1", 1, "WAITING", None, ts()), (2, "r1", "j1", 2, "IN_PROGRESS", None, ts()),
              (3, "r1", "j1", 3, "COMPLETED", None, ts()), (4, "r1", "j1", 4, "ERROR", "[]", ts()),
              (5, "r1", "j2", 1, "ERROR", "[]", ts()), (6, "r2", "j3", 2, "COMPLETED", None, ts()),
              (7, "r2", "j3", 1, "IN_PROGRESS", None, ts()), (8, "r3", "j2", 2, "COMPLETED", None, ts())]
    parts = [[events[3], events[0]], [events[6], events[2], events[2], events[7]], [events[1], events[4], events[5]]]
    make = lambda s, rows: table(s, "import_job_events", rows)
    sink = import_status.StatusTableWriter(spark, f"{workdir}/table")
    _run_in_parts(spark, parts, workdir, import_status.job_end_updates, "import_job_events", make, "update", sink)
    got = {r.revision_id: tuple(r) for r in import_status.current_status(spark, f"{workdir}/table").collect()}
    want = {r.revision_id: tuple(r) for r in imports.import_status(table(spark, "import_job_events", events)).collect()}
    assert got == want


def test_incremental_refresh_counts_versions_and_ignores_repeats(spark, workdir):
    k = dict(dataset="d", asset="k")
    parts = [[snapshot(1, 1, b"A", days=1, **k), snapshot(2, 1, b"A", days=2, **k)],
             [snapshot(3, 1, b"B", days=3, **k), snapshot(2, 1, b"A", days=2, **k)],
             [snapshot(4, 1, b"C", days=2.5, **k)],  # late: fetched before fetch 3
             [snapshot(3, 1, b"B", days=3, **k)]]     # the same fetch delivered again
    root = f"{workdir}/store"
    _run_in_parts(spark, parts, workdir, lambda s: s, sink=incremental.RefreshBatch(spark, root))
    row = incremental.key_versions(spark, root).first()
    # In fetch-time order the contents are A A C B: three versions, the newest B.
    assert (row.md5, row.last_fetch_id, row.n_versions) == (hashlib.md5(b"B").hexdigest(), 3, 3)
    revs = spark.read.parquet(f"{root}/revisions").select("run_id").collect()
    assert sorted(r.run_id for r in revs) == [0, 1], "only micro-batches with a real change commit"


def test_ingest_volume_stream_counts_each_timely_fetch_once(spark, workdir):
    parts = [[snapshot(1, 1, b"abc", days=0), snapshot(2, 1, None, days=1)],
             [snapshot(2, 1, None, days=1), snapshot(3, 2, b"de", days=3, dataset="e")],
             [snapshot(4, 1, b"f", days=10), snapshot(5, 1, b"late", days=-150, landed_days=10.5),
              snapshot(6, 1, b"k", days=-9, landed_days=10.6)]]
    sink = volume.VolumeTableWriter(spark, f"{workdir}/table")
    _run_in_parts(spark, parts, workdir, volume.fetch_sizes, sink=sink)
    got = sorted(tuple(r) for r in volume.current_volume(spark, f"{workdir}/table").collect())
    assert [(str(w), d, n, f, b) for w, d, n, f, b in got] == [
        ("2024-12-23", "ds", 1, 0, 1), ("2024-12-30", "ds", 2, 1, 3), ("2025-01-06", "e", 1, 0, 2), ("2025-01-13", "ds", 1, 0, 1)]


def test_alert_sql_on_rows_with_outages(spark, workdir):
    rows = [snapshot(i, 7, None if i in (2, 3, 4, 5, 8, 9, 10) else b"ok", days=i) for i in range(1, 12)]
    rows += [snapshot(3, 7, None, days=3), snapshot(20, 8, None, days=1), snapshot(21, 8, None, days=2)]
    path = f"{workdir.replace('file:', '')}/snapshots.parquet"
    snapshots_df(spark, rows).coalesce(1).write.parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW snapshots AS SELECT * FROM read_parquet('{path}/*.parquet')")
    got = sorted(r[0] for r in con.execute(alerts.FETCH_FAILURE_ALERTS_SQL).fetchall())
    assert got == [4, 10]


def test_micro_batches_read_the_last_state_only(spark, workdir):
    parts = [[snapshot(10 * i + k, k, bytes([i % 3 if k else i]), days=i, dataset="d", asset=f"k{k}") for k in range(3)] for i in range(4)]
    root = f"{workdir}/store"
    _run_in_parts(spark, parts, workdir, lambda s: s, sink=incremental.RefreshBatch(spark, root))
    for run in range(1, 5):
        files = incremental.key_state(spark, root, run).inputFiles()
        assert files and all(f"run_id={run - 1}" in f for f in files), "older runs are not read"
    assets = spark.read.parquet(f"{root}/revision_assets").filter("run_id = 3").collect()
    assert {(r.object_key, r.object_run_id) for r in assets} == {(f"d/dataset/k{k}.csv", 3) for k in range(3)}


def test_overdue_requests_are_reported_once(spark, workdir):
    def revision(name, day, finalized=True, dataset="d"):
        return (name, dataset, "arn", None, finalized, ts(day), None)

    def receipt(number, name, day, change_set="c"):
        return (number, name, change_set, None, ts(day))

    settings = table(spark, "data_sets", [("d", "b", "a/1", "prod", None, None, ts()), ("free", "b", "a/2", "blank", None, None, ts())])
    steps = [([revision("late", 0), revision("answered", 0), revision("open", 0, False)], []),
             ([revision("refused", 1), revision("free", 1, dataset="free"), revision("silent", 1)], [receipt(1, "answered", 3)]),
             ([revision("x", 5)], [receipt(2, "refused", 4, ""), receipt(3, "late", 3.5), receipt(4, "y", 6)]),
             ([revision("y", 6), revision("new", 9)], [receipt(5, "silent", 9)])]
    seen = []
    for i, (revisions, receipts) in enumerate(steps):
        for name, rows in (("revisions", revisions), ("change_set_receipts", receipts)):
            _land(spark, rows, f"{workdir}/{name}", f"part-{i}", lambda s, r, name=name: table(s, name, r))
        streams = [runner.read_stream(spark, f"{workdir}/{name}/*", name) for name in ("revisions", "change_set_receipts")]
        seen.append(sorted(r.revision_id for r in overdue.overdue_change_sets(spark, *streams, settings, f"{workdir}/out").collect()))
    # Time moves on with the slower input: to day 1, 5 and 9 after the second, third and fourth step.
    assert seen == [[], [], ["late", "silent"], ["late", "silent", "x"]]


def test_landing_steps_are_counted_once(spark, workdir):
    steps = [[snapshot(1, 1, b"A", days=1), snapshot(1, 1, b"A", days=1), snapshot(2, 1, None, days=2)],
             [snapshot(3, 1, b"A", days=35), snapshot(4, 1, b"B", days=36)], [snapshot(5, 1, b"B", days=70)]]
    for i, rows in enumerate(steps):
        snapshots_df(spark, rows).write.mode("append").parquet(f"{workdir}/landing")
        for _ in range(2 - i % 2):  # a restart without new files changes nothing
            offsets.consume(spark, f"{workdir}/landing", f"{workdir}/out")
    got = sorted((str(r.landed_month), *tuple(r)[1:]) for r in offsets.monthly_offsets(spark, f"{workdir}/out").collect())
    assert got == [("2025-01-01", 0, 2, 1), ("2025-02-01", 2, 4, 1), ("2025-03-01", 4, 5, 0)]
