"""Observation histories and store repair against plain Python over the tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.rows import snapshot, snapshots_df
from tests.test_published import assets_of, bytes_by_tag, finalized, utc
from tidemark import jobs
from tidemark.operators import revisions, vintages
from tidemark.plans import recall, repair, replay, store
from tidemark.sources.tables import Tables


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_vintages_and_past_states(spark, root):
    valid = brute.valid_fetches(root).sort_values(["source_id", "fetched_at", "fetch_id"])
    valid = valid.drop_duplicates(["source_id", "fetched_at"], keep="last")
    want, at, state = [], dt.datetime(2026, 3, 1), []
    for source, rows in valid.groupby("source_id"):
        fetched = [(utc(t), {o[1]: o[2] for o in brute.observations(bytes(c))}) for t, c in zip(rows.fetched_at, rows.content)]
        open_spans = {}
        for time, series in fetched:
            for day, (value, since) in list(open_spans.items()):
                if day not in series or series[day] != value:
                    want.append((int(source), day, value, since, time))
                    del open_spans[day]
            for day, value in series.items():
                open_spans.setdefault(day, (value, time))
        want += [(int(source), day, value, since, None) for day, (value, since) in open_spans.items()]
        known = [series for time, series in fetched if time <= at]
        state += [(int(source), day, value) for day, value in (known[-1] if known else {}).items()]
    history = jobs.observation_vintages(spark, root)
    assert history.columns == ["source_id", "obs_date", "value", "valid_from", "valid_to"]
    assert sorted(map(tuple, history.collect()), key=str) == sorted(want, key=str)
    assert sorted(map(tuple, vintages.values_at(history, at).collect()), key=str) == sorted(state, key=str)


def test_vintages_of_returning_and_missing_values(spark):
    bodies = [b"DATE,A\n2024-01-01,1\n2024-02-01,.\n", b"DATE,A\n2024-01-01,2\n2024-02-01,.\n", b"DATE,A\n2024-02-01,.\n",
              b"DATE,A\n2024-01-01,2\n2024-02-01,3\n"]
    rows = snapshots_df(spark, [snapshot(i, 1, body, days=i) for i, body in enumerate(bodies)])
    got = vintages.observation_vintages(rows).orderBy("obs_date", "valid_from").collect()
    assert [None if r.value is None else int(r.value) for r in got] == [1, 2, 2, None, 3]
    assert [r.valid_to is None for r in got] == [False, False, True, False, True]
    assert vintages.observation_vintages(rows.limit(0)).count() == 0


def test_repair_restores_published_bytes_once(spark, root, workdir):
    found, assets = bytes_by_tag(root), assets_of(root)
    present = {(o.bucket, o.object_key) for o in brute.load(root, "stored_objects").itertuples()}
    tags = {}
    for rows in finalized(root).values():
        for _, bucket, key, tag in assets[rows[-1][1]]:
            tags.setdefault((bucket, key), set()).add(tag)
    want, bodies = [], {}
    for key, wanted in tags.items():
        bytes_of = {found.get((*key, tag)) for tag in wanted}
        outcome = ("present" if key in present else "no_bytes" if None in bytes_of else "conflict" if len(bytes_of) > 1
                   else "restored")
        if outcome == "restored":
            bodies[key] = bytes_of.pop()
            want.append((*key, outcome, brute.md5(bodies[key]), len(bodies[key])))
        else:
            want.append((*key, outcome, None, None))
    t = Tables(spark, root)

    def run(run_id):
        return repair.repair_store(spark, t.revisions, t.revision_assets, t.stored_objects, t.snapshots, workdir, run_id).collect()

    assert sorted(map(tuple, run(1)), key=str) == sorted(want, key=str)
    assert sorted(map(tuple, run(1)), key=str) == sorted(want, key=str), "a stopped repair can be run again"
    restored = repair.restored_objects(spark, workdir)
    assert {(r.bucket, r.object_key): bytes(r.content) for r in restored.collect()} == bodies
    assert not [r for r in run(2) if r.outcome == "restored"]
    listed = t.stored_objects.select("bucket", "object_key").union(restored.select("bucket", "object_key"))
    missing = revisions.missing_objects(t.revisions, t.revision_assets, listed)
    assert {(r.bucket, r.object_key) for r in missing.select(F.col("bucket"), "object_key").collect()} == {
        r[:2] for r in want if r[2] in ("no_bytes", "conflict")}


def test_reclaimable_payloads_against_a_sequential_store(spark, root):
    snapshots = Tables(spark, root).snapshots
    rows = sorted(replay.replayed_assets(snapshots).collect(), key=lambda r: r.run_at)
    store, versions, revisions_of = {}, {}, {}
    for run_at in sorted({r.run_at for r in rows}):
        run = [r for r in rows if r.run_at == run_at]
        for r in run:
            if store.get((r.bucket, r.object_key), (None, None))[1] != r.md5:
                store[r.bucket, r.object_key] = run_at, r.md5
                versions[run_at, r.bucket, r.object_key] = [r.md5, 0]
        for name in {r.dataset_name for r in run if store[r.bucket, r.object_key][0] == run_at}:
            listed = [(store[r.bucket, r.object_key][0], r.bucket, r.object_key) for r in run if r.dataset_name == name]
            revisions_of.setdefault(name, []).append((run_at, listed))
    for revisions_made in revisions_of.values():
        for run_at, listed in revisions_made:
            if run_at >= dt.datetime(2026, 1, 1) or run_at == revisions_made[-1][0]:
                for version in listed:
                    versions[version][1] += 1
    got = jobs.reclaimable_payloads(spark, root).collect()
    assert sorted(map(tuple, got), key=str) == sorted(((*k, md5, n, n == 0) for k, (md5, n) in versions.items()), key=str)
    assert any(r.reclaimable for r in got) and not all(r.reclaimable for r in got)


def test_recall_replaces_invalid_payloads_once(spark, root, workdir):
    t = Tables(spark, root)
    log = brute.fetches(root)
    log = log[log.content.notna()].sort_values(["fetched_at", "fetch_id"])
    bodies = {int(r.fetch_id): bytes(r.content) for r in log.itertuples()}
    before, last = {}, {}
    for r in log.itertuples():
        before[int(r.fetch_id)] = last.get(r.source_id)
        if brute.validate(bytes(r.content))[0] is None:
            last[r.source_id] = int(r.fetch_id)
    made = {}
    for r in replay.replayed_assets(t.snapshots).collect():
        made.setdefault((r.dataset_name, r.run_at), []).append(r)
    made = {k: rows for k, rows in sorted(made.items()) if any(r.changed for r in rows)}
    bad = {k: [r.fetch_id for r in rows if brute.validate(bodies[r.fetch_id])[0]] for k, rows in made.items()}
    want, corrected = [], {}
    for (name, run_at), wrong in bad.items():
        if wrong:
            good = [at for (other, at), w in bad.items() if other == name and at > run_at and not w]
            n = sum(before[f] is not None for f in wrong)
            want.append((run_at, name, len(made[name, run_at]), len(wrong), n, min(good, default=None)))
            if n == len(wrong) and run_at == max(at for other, at in made if other == name):
                corrected[name] = sorted(bodies[before[r.fetch_id] if r.fetch_id in wrong else r.fetch_id] for r in made[name, run_at])

    def run(run_id):
        got = recall.recall_bad_revisions(spark, t.snapshots, t.data_sets, workdir, dt.datetime(2027, 2, 1), run_id)
        assert got.columns == ["run_at", "dataset_name", "n_assets", "n_invalid", "n_replaceable", "good_again_at"]
        assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
        return store.visible_revisions(spark, workdir).filter(F.col("run_id") == run_id).collect()

    assert want and sorted(r.dataset_name for r in run(1) if r.finalized) == sorted(corrected)
    published = {}
    for r in store.read(spark, workdir, "objects").collect():
        published.setdefault(r.dataset_name, []).append(bytes(r.content))
    assert {name: sorted(found) for name, found in published.items()} == corrected
    assert not run(2)


def test_recall_corrects_a_dataset_and_reports_the_rest(spark, workdir):
    good, newer, page = b"DATE,A\n2024-01-01,1\n", b"DATE,B\n2024-01-01,2\n", b"<html>made-up error page</html>"
    rows = [snapshot(1, 1, good, days=0), snapshot(2, 1, page, days=7), snapshot(3, 2, newer, days=7, asset="other"),
            snapshot(4, 3, page, days=7, dataset="never good")]
    data_sets = spark.createDataFrame([("ds", "arn", None)], "dataset_name string, dataset_arn string, product_id string")
    args = (spark, snapshots_df(spark, rows), data_sets, workdir, dt.datetime(2027, 2, 1))
    report = {r.dataset_name: (r.n_assets, r.n_invalid, r.n_replaceable) for r in recall.recall_bad_revisions(*args, 1).collect()}
    assert report == {"ds": (2, 1, 1), "never good": (1, 1, 0)}
    assert [r.dataset_name for r in store.visible_revisions(spark, workdir).collect()] == ["ds"]
    assert sorted(bytes(r.content) for r in store.read(spark, workdir, "objects").collect()) == [good, newer]
    recall.recall_bad_revisions(*args, 2)
    assert store.visible_revisions(spark, workdir).count() == 1
