"""Payload queries checked against plain-Python statements of their rules on sf0.01 and on odd rows."""

import os

import pytest

from tests import brute
from tidemark import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_payload_validation(spark, root):
    f = brute.fetches(root)
    f = f[f.content.notna()]
    want = sorted((int(i),) + brute.validate(bytes(c)) for i, c in zip(f.fetch_id, f.content))
    got = sorted((r.fetch_id, r.reason, r.n_rows) for r in jobs.payload_validation(spark, root).collect())
    assert got == want


def test_snapshot_observations(spark, root):
    f = brute.fetches(root)
    f = f[f.content.notna()]
    want = sorted((int(i),) + o for i, c in zip(f.fetch_id, f.content) for o in brute.observations(bytes(c)))
    got = sorted((r.fetch_id, r.line_no, r.obs_date, r.value, r.corrupt_record)
                 for r in jobs.snapshot_observations(spark, root).collect())
    assert len(got) == len(want)
    assert got == want


def test_latest_observations_and_missing_values(spark, root):
    latest = brute.latest_valid(root)
    want = sorted((int(s), o[1], o[2], int(i)) for s, i, c in zip(latest.source_id, latest.fetch_id, latest.content)
                  for o in brute.observations(bytes(c)))
    got = sorted((r.source_id, r.obs_date, r.value, r.fetch_id) for r in jobs.latest_observations(spark, root).collect())
    assert got == want
    report = {r.source_id: r for r in jobs.missing_value_report(spark, root).collect()}
    for s, i, c in zip(latest.source_id, latest.fetch_id, latest.content):
        obs = brute.observations(bytes(c))
        r = report[int(s)]
        assert r.n_obs == len(obs) and r.n_missing == sum(o[2] is None for o in obs)
        assert r.last_missing == (max(obs, key=lambda o: o[1])[2] is None)


def test_observation_restatements(spark, root):
    v = brute.valid_fetches(root).sort_values(["source_id", "fetched_at", "fetch_id"])
    want = []
    for _, g in v.groupby("source_id"):
        rows = list(zip(g.fetch_id, g.content))
        for (pid, pc), (fid, fc) in zip(rows, rows[1:]):
            if bytes(pc) == bytes(fc):
                continue
            old = {o[1]: o[2] for o in brute.observations(bytes(pc))}
            new = {o[1]: o[2] for o in brute.observations(bytes(fc))}
            for d in old.keys() & new.keys():
                if old[d] != new[d]:
                    want.append((int(fid), int(pid), d, old[d], new[d]))
    got = [(r.fetch_id, r.prev_fetch_id, r.obs_date, r.old_value, r.new_value)
           for r in jobs.observation_restatements(spark, root).collect()]
    assert sorted(got) == sorted(want)


def test_first_release_values(spark, root):
    v = brute.valid_fetches(root).sort_values(["fetched_at", "fetch_id"])
    seen = {}
    for s, fa, c in zip(v.source_id, v.fetched_at, v.content):
        for _, d, val, _ in brute.observations(bytes(c)):
            if val is None or d is None:
                continue
            e = seen.setdefault((int(s), d), {"first": val, "at": fa, "values": set()})
            e["latest"] = val
            e["values"].add(val)
    want = sorted((s, d, e["first"], e["at"].to_pydatetime().replace(tzinfo=None), e["latest"], len(e["values"]))
                  for (s, d), e in seen.items())
    got = sorted((r.source_id, r.obs_date, r.first_value, r.first_seen_at.replace(tzinfo=None), r.latest_value, r.n_values)
                 for r in jobs.first_release_values(spark, root).collect())
    assert got == want


def test_cosmetic_changes(spark, root):
    f = brute.fetches(root)
    f = f[f.content.notna()]
    want = []
    for _, g in f.groupby("source_id"):
        rows = list(zip(g.fetch_id, g.content))
        for (pid, pc), (fid, fc) in zip(rows, rows[1:]):
            if bytes(pc) != bytes(fc):
                want.append((int(fid), int(pid), brute.normalized(bytes(pc)) == brute.normalized(bytes(fc))))
    got = [(r.fetch_id, r.prev_fetch_id, r.cosmetic) for r in jobs.cosmetic_changes(spark, root).collect()]
    assert sorted(got) == sorted(want)


def test_near_duplicate_series(spark, root):
    latest = brute.latest_valid(root)
    sets = {}
    for s, c in zip(latest.source_id, latest.content):
        lines = set(brute.split_lines(brute.decode(bytes(c)))[1:])
        if lines:
            sets[int(s)] = lines
    got = {(r.source_a, r.source_b): r.similarity for r in jobs.near_duplicate_series(spark, root).collect()}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            sim = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if sim >= 0.95:
                assert (a, b) in got
            if (a, b) in got:
                assert sim >= 0.8 and abs(got[(a, b)] - sim) < 1e-9
