"""Published series, release notes and missed changes against plain Python over the tables."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.rows import UTC, snapshot, snapshots_df, table, ts
from tidemark import jobs
from tidemark.operators import published
from tidemark.plans import missed, store

AS_OF = dt.datetime(2026, 7, 1)
AUDIT = dt.datetime(2027, 2, 1)


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def utc(t):
    return t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t


def tags(body, part=8 << 20):
    parts = [body[i:i + part] for i in range(0, len(body), part)]
    return {brute.md5(body), f"{brute.md5(b''.join(bytes.fromhex(brute.md5(p)) for p in parts))}-{len(parts)}"}


def keyed_fetches(root):
    rows = brute.fetches(root)
    rows = rows[rows.content.notna()]
    return [(r.bucket, brute.object_key(r.dataset_name, r.asset_name if isinstance(r.asset_name, str) else None), bytes(r.content), r)
            for r in rows.itertuples()]


def bytes_by_tag(root):
    return {(bucket, key, tag): body for bucket, key, body, _ in keyed_fetches(root) for tag in tags(body)}


def finalized(root):
    out = defaultdict(list)
    revisions = brute.load(root, "revisions")
    for r in revisions[revisions.finalized].itertuples():
        out[r.dataset_name].append((utc(r.created_at), r.revision_id))
    return {name: sorted(rows) for name, rows in out.items()}


def assets_of(root):
    out = defaultdict(list)
    for a in brute.load(root, "revision_assets").itertuples():
        out[a.revision_id].append((a.asset_id, a.bucket, a.object_key, a.etag.strip('"')))
    return out


def test_published_series(spark, root):
    found, assets, want = bytes_by_tag(root), assets_of(root), []
    for name, revisions in finalized(root).items():
        current = [r for t, r in revisions if t <= AS_OF]
        for asset, bucket, key, tag in assets[current[-1]] if current else []:
            body = found.get((bucket, key, tag))
            if body is not None and brute.validate(body)[0] is None:
                want += [(asset, name, day, value) for _, day, value, _ in brute.observations(body)]
    got = [tuple(r) for r in jobs.published_series_as_of(spark, root).collect()]
    assert want and Counter(got) == Counter(want)


def test_release_notes(spark, root):
    found, assets, want = bytes_by_tag(root), assets_of(root), []
    for name, revisions in finalized(root).items():
        for (_, before), (_, revision) in zip(revisions, revisions[1:]):
            old, new = ({k: [found.get((*k, a[3])) for a in assets[r] if a[1:3] == k] for k in {a[1:3] for a in assets[r]}}
                        for r in (before, revision))
            for key in old.keys() & new.keys():
                if len(old[key]) > 1 or len(new[key]) > 1 or None in (old[key][0], new[key][0]) or old[key] == new[key]:
                    continue
                if brute.validate(old[key][0])[0] or brute.validate(new[key][0])[0]:
                    continue
                a, b = ({day: value for _, day, value, _ in brute.observations(body[0])} for body in (old[key], new[key]))
                want.append((revision, name, *key, len(b.keys() - a.keys()), sum(a[d] != b[d] for d in a.keys() & b.keys()),
                             len(a.keys() - b.keys()), max(b)))
    got = [tuple(r) for r in jobs.revision_release_notes(spark, root).collect()]
    assert want and sorted(got) == sorted(want)


def test_release_notes_hold_no_row_for_each_observation(spark):
    """Compared series meet as arrays: no step sorts or groups single observations."""
    days = [f"20{y:02}-{m:02}-01" for y in range(10, 40) for m in range(1, 13)]
    old = "DATE,X\n" + "".join(f"{d},1.5\n" for d in days[:-2])
    new = "DATE,X\r\n" + "".join(f"{d},{'.' if i == 3 else '1.50' if i else 2}\r\n" for i, d in enumerate(days) if i != 5)
    snaps = snapshots_df(spark, [snapshot(1, 1, old.encode()), snapshot(2, 1, new.encode()), snapshot(2, 1, new.encode())])
    pairs = snaps.groupBy().agg(F.max("fetch_id").alias("new_id"), F.min("fetch_id").alias("old_id"))
    found = published.content_changes(pairs, snaps)
    assert [tuple(r)[2:] for r in found.collect()] == [(2, 2, 1, dt.date(2039, 12, 1))]
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()


def missed_by_hand(root):
    """Per dataset: current payloads, those that were missed, and whether two sources share a key."""
    newest = {}
    for bucket, key, body, r in keyed_fetches(root):
        if max(utc(r.fetched_at), utc(r.landed_at)) <= AUDIT:
            newest[r.source_id] = max(newest.get(r.source_id, ()), (utc(r.fetched_at), r.fetch_id, bucket, key, body))
    stored = {(o.bucket, o.object_key): o.etag.strip('"') for o in brute.load(root, "stored_objects").itertuples()}
    current = {name: rows[-1][1] for name, rows in finalized(root).items()}
    published = {(name, *a[1:]) for name, revision in current.items() for a in assets_of(root)[revision]}
    uses = Counter(row[2:4] for row in newest.values())
    revised = set(brute.load(root, "revisions").dataset_name)
    out = defaultdict(lambda: [0, 0, False])
    for s in brute.load(root, "asset_sources").itertuples():
        if s.source_id in newest and s.dataset_name in revised:
            _, _, bucket, key, body = newest[s.source_id]
            known = any((s.dataset_name, bucket, key, tag) in published for tag in tags(body))
            row = out[s.dataset_name]
            row[0] += 1
            row[1] += stored.get((bucket, key)) in tags(body) and not known
            row[2] |= uses[bucket, key] > 1
    return out


def test_missed_changes(spark, root):
    valid = {r.dataset_name for r in jobs.validate_data_sets(spark, root).collect() if r.is_valid}
    want = sorted((name, n, k, k > 0 and not shared and name in valid) for name, (n, k, shared) in missed_by_hand(root).items())
    assert want and sorted(map(tuple, jobs.publish_missed_changes(spark, root).collect())) == want


def missed_tables(spark):
    """A payload that the store has and the newest revision lacks, beside a published one and one that no store has."""
    bodies = {"a": b"DATE,X\n2020-01-01,1\n", "b": b"DATE,X\n2020-01-01,2\n", "c": b"DATE,X\n2020-01-01,3\n"}
    snaps = [snapshot(i, i, body, days=5, dataset="d1", asset=name) for i, (name, body) in enumerate(bodies.items())]
    tag = {name: f'"{brute.md5(body)}"' for name, body in bodies.items()}
    stored = [(f"d1/dataset/{name}.csv", "b", tag[name], 1, ts()) for name in "ab"]
    listed = [("x1", "r1", "b", "d1/dataset/a.csv", tag["a"], 1, ts()), ("x2", "r1", "b", "d1/dataset/b.csv", '"old"', 1, ts())]
    revisions = [("r1", "d1", "arn", None, True, ts(1), None), ("r2", "d1", "arn", None, False, ts(6), None)]
    sources = [(i, "d1", name, "b", "u", "M", ts()) for i, name in enumerate(bodies)]
    settings = [("d1", "b", "arn:x:data-sets/d1", "blank", None, None, ts())]
    return bodies, (table(spark, "asset_sources", sources), snapshots_df(spark, snaps + snaps[:1]), table(spark, "stored_objects", stored),
                    table(spark, "data_sets", settings), table(spark, "revisions", revisions), table(spark, "revision_assets", listed))


def test_missed_change_is_published_once(spark, workdir):
    bodies, tables = missed_tables(spark)
    first = missed.publish_missed_changes(spark, *tables, workdir, ts(10), run_id=1).collect()
    assert list(map(tuple, first)) == [("d1", 3, 1, True)]
    assets = store.visible_revision_assets(spark, workdir).collect()
    assert {(a.object_key[-5], a.etag.strip('"')) for a in assets} == {(n, brute.md5(b)) for n, b in bodies.items()}
    written = {r.object_key[-5]: bytes(r.content) for r in store.read(spark, workdir, "objects").collect()}
    assert written == {"c": bodies["c"]}, "the store has the other payloads"
    again = missed.publish_missed_changes(spark, *tables, workdir, ts(11), run_id=2).collect()
    assert list(map(tuple, again)) == [("d1", 3, 0, False)]
    assert store.visible_revisions(spark, workdir).count() == 1


def test_assets_without_usable_bytes_are_reported(spark):
    snaps = [snapshot(1, 1, b"<html>", dataset="d", asset="a"), snapshot(2, 2, b"DATE,X\n2020-01-01,.\n", dataset="d", asset="b")]
    listed = [(f"x{k}", "r1", "b", f"d/dataset/{k}.csv", f'"{brute.md5(body)}"', 1, ts())
              for k, body in [("a", b"<html>"), ("b", b"DATE,X\n2020-01-01,.\n"), ("c", b"gone")]]
    revisions = [("r1", "d", "arn", None, True, ts(1), None), ("r2", "d", "arn", None, True, ts(9), None)]
    log = snapshots_df(spark, snaps)
    assets = published.assets_as_of(table(spark, "revisions", revisions), table(spark, "revision_assets", listed), log, ts(5))
    assert {r.asset_id: r.problem for r in assets.collect()} == {"xa": "bad_header", "xb": None, "xc": "missing"}
    rows = [(r.asset_id, r.obs_date, r.value) for r in published.series_of(assets, log).collect()]
    assert rows == [("xb", dt.date(2020, 1, 1), None)], "a missing value is a row, and later revisions change nothing"
