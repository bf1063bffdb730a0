"""Small invented tables for tests; every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from tidemark import schemas

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 1, 3, 7, 45, tzinfo=UTC)


def ts(days: float = 0.0, hours: float = 0.0) -> dt.datetime:
    return T0 + dt.timedelta(days=days, hours=hours)


def snapshot(fetch_id, source_id, content, days=0.0, dataset="ds", asset=None, bucket="b", landed_hours=0.01,
             attempts=1, status=200, error=None, landed_days=None):
    fetched = ts(days)
    landed = fetched + dt.timedelta(hours=landed_hours) if landed_days is None else ts(landed_days)
    if content is None and error is None:
        error = "timed out"
    return (fetch_id, source_id, dataset, asset, bucket, f"https://example.invalid/{source_id}", fetched, landed,
            attempts, status if content is not None else None, error, content)


def snapshots_df(spark, rows):
    return spark.createDataFrame(rows, schemas.SNAPSHOTS)


def table(spark, name, rows):
    return spark.createDataFrame(rows, schemas.TABLES[name])
