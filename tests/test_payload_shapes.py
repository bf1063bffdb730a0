"""Payload anomalies and tags of payloads in parts, on bodies made up for the tests."""

import pytest

from tests.rows import snapshot, snapshots_df
from tidemark.operators import changes, fetch_log, fingerprint, models


def _series(n):
    return b"DATE,X\n" + b"".join(b"%d-%02d-01,%d.5\n" % (1990 + i // 12, i % 12 + 1, 100 + i) for i in range(n))


def test_anomalies_name_planted_bad_bodies_only(spark):
    normal = [_series(20 + i) for i in range(12)]
    page = b"The service is under maintenance. " * 40 + b"<HTML><body>Try later</body></html>"
    planted = [(b"", "empty"), (page, "html_page"), (_series(5), "truncated"), (_series(80), "size_jump"),
               (_series(32)[:-1], None), (b"DATE,X\n1990-01-01,abc\n", "malformed")]
    bodies = normal + [body for body, _ in planted]
    rows = [snapshot(i, 1, body, days=7 * i) for i, body in enumerate(bodies)]
    found = {r.fetch_id: r for r in models.payload_anomaly_model(snapshots_df(spark, rows + rows[:2])).collect()}
    assert len(found) == len(bodies)
    assert not any(found[i].is_anomaly for i in range(12))
    got = [found[12 + i].anomaly for i in range(len(planted))]
    assert [g and g.split(":")[0] for g in got] == [want for _, want in planted]


def test_tags_of_part_rows_equal_those_of_whole_payloads(spark):
    size = 10
    bodies = {1: b"x" * 35, 2: b"y" * 10, 3: b"", 4: bytes(range(200)), 5: b"z" * 20}
    parts = [(i, n // size + 1, body[n:n + size]) for i, body in bodies.items() for n in range(0, max(len(body), 1), size)]
    rows = spark.createDataFrame(parts[::-1] + parts[:3] + [(6, 1, b"a"), (6, 2, None)],
                                 "fetch_id long, part_number int, content binary")
    got = {r.fetch_id: (r.multipart_etag, r.n_parts)
           for r in fingerprint.multipart_etag_of_parts(rows, ["fetch_id"]).collect()}
    whole = snapshots_df(spark, [snapshot(i, 1, body) for i, body in bodies.items()])
    want = {r.fetch_id: (r.multipart_etag, r.n_parts) for r in fingerprint.multipart_etag(whole, size).collect()}
    assert got.pop(6)[0] is None
    assert got == want


def test_digest_log_refuses_another_part_size(spark, workdir):
    fetch_log.digest_log(snapshots_df(spark, [snapshot(1, 1, b"a")]), 10).write.parquet(workdir)
    log = spark.read.parquet(workdir)
    assert fetch_log.fetches(log, 10).count() == 1
    with pytest.raises(ValueError, match="10-byte parts"):
        fetch_log.fetches(log, 20)
