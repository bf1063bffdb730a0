"""Streaming alert when a source fails three fetches in a row, once per outage.

Per source, rows are taken in landing order (landed_at, then fetch_id); a
row at or before the last taken position (a repeated delivery) is ignored. A
count of consecutive failed fetches is reset by a success, and an alert is
emitted when the count reaches the threshold, so one outage alerts once. The
count, the start of the current streak and the last taken position are
checkpointed state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

FAILURES_TO_ALERT = 3
OUTPUT_SCHEMA = "fetch_id long, source_id long, fetched_at timestamp, streak_started_at timestamp"
STATE_SCHEMA = "streak long, streak_start_micros long, last_landed_micros long, last_fetch_id long"


def _alerts(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    pdf = pd.concat(list(batches), ignore_index=True).sort_values(["landed_micros", "fetch_id"], kind="stable")
    streak, start, last_landed, last_id = state.get if state.exists else (0, None, None, None)
    out = []
    for fetch_id, fetched, landed, failed in zip(pdf["fetch_id"], pdf["fetched_micros"], pdf["landed_micros"],
                                                  pdf["failed"]):
        if last_landed is not None and (landed, fetch_id) <= (last_landed, last_id):
            continue
        last_landed, last_id = int(landed), int(fetch_id)
        if failed:
            streak += 1
            if streak == 1:
                start = int(fetched)
            if streak == FAILURES_TO_ALERT:
                out.append((int(fetch_id), int(key[0]), int(fetched), start))
        else:
            streak, start = 0, None
    state.update((streak, start, last_landed, last_id))
    if out:
        frame = pd.DataFrame(out, columns=["fetch_id", "source_id", "fetched_at", "streak_started_at"])
        for col in ("fetched_at", "streak_started_at"):
            frame[col] = pd.to_datetime(frame[col], unit="us", utc=True)
        yield frame


def fetch_failure_alerts(snapshots: DataFrame) -> DataFrame:
    """Streaming alerts (third failed fetch in a row) per source, from a stream of snapshots."""
    rows = snapshots.select("fetch_id", "source_id", F.unix_micros("fetched_at").alias("fetched_micros"),
                            F.unix_micros("landed_at").alias("landed_micros"),
                            F.col("content").isNull().alias("failed"))
    return rows.groupBy("source_id").applyInPandasWithState(
        _alerts, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


# Checking SQL (DuckDB): alerts once the whole table has been taken in landing order.
FETCH_FAILURE_ALERTS_SQL = f"""
WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM snapshots ORDER BY fetch_id),
runs AS (
    SELECT fetch_id, source_id, fetched_at, content IS NULL AS failed,
           sum(CASE WHEN content IS NULL THEN 0 ELSE 1 END) OVER w AS grp
    FROM f WINDOW w AS (PARTITION BY source_id ORDER BY landed_at, fetch_id)),
counted AS (
    SELECT *, row_number() OVER (PARTITION BY source_id, grp ORDER BY fetched_at_order) AS k,
           first(fetched_at) OVER (PARTITION BY source_id, grp ORDER BY fetched_at_order) AS streak_started_at
    FROM (SELECT r.*, row_number() OVER (PARTITION BY r.source_id ORDER BY s.landed_at, r.fetch_id) AS fetched_at_order
          FROM runs r JOIN f s USING (fetch_id))
    WHERE failed)
SELECT fetch_id, source_id, fetched_at, streak_started_at FROM counted WHERE k = {FAILURES_TO_ALERT}"""
