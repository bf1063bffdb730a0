"""Streams, sketches, models and sources on sf0.01, checked against plain-Python statements."""

import os
import statistics

import pytest

from tests import brute
from tests.rows import snapshot, snapshots_df
from tidemark import jobs
from tidemark.operators import similarity
from tidemark.sources import fetch, objects, series_csv


def _keyed(root):
    s = brute.load(root, "snapshots")
    names = []
    for d, a in zip(s.dataset_name, s.asset_name):
        name = (a if a is not None else d) + ".csv"
        name = name[name.index("/") + 1:] if "/" in name else name
        names.append(d + "/dataset/" + name.replace(" ", "_").lower())
    s["object_key"] = names
    return s


def test_change_stream_matches_landing_order_rule(spark, sf001):
    s = _keyed(sf001)
    s = s[s.content.notna()].sort_values(["landed_at", "fetch_id"])
    state, want = {}, []
    for r in s.itertuples():
        key = (r.bucket, r.object_key)
        last = state.get(key)
        if last is not None and r.fetched_at <= last[0]:
            continue
        digest = brute.md5(bytes(r.content))
        if last is None or digest != last[1]:
            want.append((int(r.fetch_id), "new" if last is None or not last[2] else "modified"))
        state[key] = (r.fetched_at, digest, True if last is None else last[2] or digest != last[1])
    got = sorted((r.fetch_id, r.status) for r in jobs.change_stream(spark, sf001).collect())
    assert got == sorted(want)


def test_failure_alerts_match_landing_order_rule(spark, sf001):
    s = brute.load(sf001, "snapshots").sort_values(["landed_at", "fetch_id"])
    streak, start, taken, want = {}, {}, set(), []
    for r in s.itertuples():
        if r.fetch_id in taken:
            continue
        taken.add(r.fetch_id)
        if r.content is None:
            streak[r.source_id] = streak.get(r.source_id, 0) + 1
            if streak[r.source_id] == 1:
                start[r.source_id] = r.fetched_at
            if streak[r.source_id] == 3:
                want.append(int(r.fetch_id))
        else:
            streak[r.source_id] = 0
    got = sorted(r.fetch_id for r in jobs.fetch_failure_alerts_stream(spark, sf001).collect())
    assert got == sorted(want)


def test_incremental_refresh_versions(spark, sf001):
    s = _keyed(sf001).drop_duplicates("fetch_id")
    s = s[s.content.notna()].sort_values(["fetched_at", "fetch_id"])
    want = {}
    for r in s.itertuples():
        key = (r.dataset_name, r.object_key)
        digest = brute.md5(bytes(r.content))
        md5, fid, n = want.get(key, (None, None, 0))
        want[key] = (digest, int(r.fetch_id), n + (digest != md5))
    got = {(r.dataset_name, r.object_key): (r.md5, r.last_fetch_id, r.n_versions)
           for r in jobs.incremental_refresh(spark, sf001).collect()}
    assert got == want


def test_ingest_volume_stream_matches_batch_counts(spark, sf001):
    got = sorted(tuple(r) for r in jobs.ingest_volume_stream(spark, sf001).collect())
    batch = sorted((r.week, r.dataset_name, r.n_fetches, r.n_failed, r.bytes)
                   for r in jobs.weekly_ingest_volume(spark, sf001).collect())
    assert got == batch


def test_approximate_quantiles_within_rank_error(spark, sf001):
    f = brute.fetches(sf001)
    f = f[f.content.notna()]
    sizes = {d: sorted(len(bytes(c)) for c in g.content) for d, g in f.groupby("dataset_name")}
    for r in jobs.payload_size_quantiles_approx(spark, sf001).collect():
        xs = sizes[r.dataset_name]
        n = len(xs)
        assert r.n_payloads == n
        for q, v in ((0.5, r.p50_size), (0.9, r.p90_size), (0.99, r.p99_size)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_approximate_distinct_within_error(spark, sf001):
    f = brute.fetches(sf001)
    f = f[f.content.notna()]
    exact = {d: len({bytes(c) for c in g.content}) for d, g in f.groupby("dataset_name")}
    exact[None] = len({bytes(c) for c in f.content})
    got = {r.dataset_name: r.n_distinct_est for r in jobs.distinct_payloads_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, e in exact.items():
        assert abs(got[k] - e) <= 0.05 * e + 2


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_change_forecast_beats_base_rate(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    f = brute.fetches(root)
    f = f[f.content.notna()]
    labels = {}
    for _, g in f.groupby("source_id"):
        rows = list(zip(g.fetch_id, g.fetched_at, g.content))
        for (_, _, pc), (fid, fa, fc) in zip(rows, rows[1:]):
            labels[int(fid)] = (fa, bytes(fc) != bytes(pc))
    cutoff = brute.pd.Timestamp("2026-07-01", tz="UTC")
    train = [y for fa, y in labels.values() if fa < cutoff]
    base = sum(train) / len(train)
    test = {k: y for k, (fa, y) in labels.items() if fa >= cutoff}
    got = {r.fetch_id: r.p_change for r in jobs.next_change_forecast(spark, root).collect()}
    assert set(got) == set(test)
    model = statistics.mean(brute.log_loss(got[k], y) for k, y in test.items())
    baseline = statistics.mean(brute.log_loss(base, y) for y in test.values())
    assert model <= 0.9 * baseline


def test_near_duplicates_found_for_planted_pair(spark):
    # Two sources publishing the same invented series, one with a revised last value, plus an unrelated one.
    body = "DATE,X\n" + "".join(f"{1990 + i // 12}-{i % 12 + 1:02d}-01,{i}\n" for i in range(240))
    near = body.replace("2009-12-01,239", "2009-12-01,240")
    other = "DATE,Y\n" + "".join(f"{1950 + i // 12}-{i % 12 + 1:02d}-01,{i * 7}\n" for i in range(240))
    rows = [snapshot(1, 1, body.encode()), snapshot(2, 2, near.encode()), snapshot(3, 3, other.encode())]
    got = similarity.near_duplicate_series(snapshots_df(spark, rows)).collect()
    assert [(r.source_a, r.source_b) for r in got] == [(1, 2)]
    assert abs(got[0].similarity - 239 / 241) < 1e-12


def test_fetch_retries_and_failures(spark):
    calls = {}

    def flaky(url):
        calls[url] = calls.get(url, 0) + 1
        if url == "always" or calls[url] < 5:
            raise OSError("refused")
        return b"body"

    sleeps = []
    body, attempts, error = fetch.fetch_with_retries("flaky", flaky, sleep=sleeps.append)
    assert (body, attempts, error) == (b"body", 5, None)
    assert sleeps == pytest.approx([0.0, 0.2, 0.4, 0.6])
    body, attempts, error = fetch.fetch_with_retries("always", flaky, sleep=lambda s: None)
    assert body is None and attempts == 5 and "refused" in str(error)


def test_fetch_sources_from_file_urls(spark, workdir):
    base = workdir.replace("file:", "")
    os.makedirs(base, exist_ok=True)
    with open(f"{base}/a.csv", "wb") as fh:
        fh.write(b"\xef\xbb\xbfDATE,X\r\n2020-01-01,1\r\n")
    open(f"{base}/empty.csv", "wb").close()
    sources = spark.createDataFrame([(1, f"file://{base}/a.csv"), (2, f"file://{base}/empty.csv"),
                                     (3, f"file://{base}/missing.csv")], "source_id long, url string")
    staged = fetch.stage_fetches(spark, fetch.fetch_sources(sources, backoff_s=0.0), f"{workdir}_staged")
    rows = {r.source_id: r for r in fetch.fetch_report(staged).collect()}
    assert rows[1].md5 == brute.md5(b"\xef\xbb\xbfDATE,X\r\n2020-01-01,1\r\n") and rows[1].attempts == 1
    assert rows[2].size == 0 and not rows[2].failed
    assert rows[3].failed and rows[3].attempts == 5 and rows[3].error and rows[3].md5 is None


def test_scan_objects_and_series_csv(spark, workdir):
    base = workdir.replace("file:", "")
    os.makedirs(base, exist_ok=True)
    files = {"7.csv": b"DATE,X\n1960-01-01,1000\n1960-02-01,.\n1960-03-01,\r\nbad,5\n\n1960-05-01,1010.5",
             "8.csv": b"", "9.csv": b"\xef\xbb\xbfobservation_date,Y\r\n2020-01-01,2\r\n"}
    for name, body in files.items():
        with open(f"{base}/{name}", "wb") as fh:
            fh.write(body)
    scanned = {r.name: (r.length, r.md5) for r in objects.scan_objects(spark, workdir).collect()}
    assert scanned == {n: (len(b), brute.md5(b)) for n, b in files.items()}
    rows = sorted((r.series_id, str(r.obs_date), str(r.value), r.corrupt_record is not None)
                  for r in series_csv.read_series_csv(spark, workdir).collect())
    assert rows == [("7", "1960-01-01", "1000.000", False), ("7", "1960-02-01", "None", True),
                    ("7", "1960-03-01", "None", False), ("7", "1960-05-01", "1010.500", False),
                    ("7", "None", "5.000", True), ("9", "2020-01-01", "2.000", False)]
