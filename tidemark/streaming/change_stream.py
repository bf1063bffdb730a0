"""Streaming change detection: emit a key's payload only when its digest changes.

Rows are taken per key in landing order (landed_at, then fetch_id). A row
whose fetch time is not later than the newest fetch time already taken for
its key is late or repeated and is ignored. A taken row is emitted when its
MD5 differs from the previous taken row's, or when it is the key's first;
``A A A B A`` emits ``A B A``. The per-key state (newest fetch time, last
digest, whether the key has been emitted) lives in the state store, is
checkpointed with the query and never expires, so results do not depend on
micro-batch boundaries, stops or restarts. Only digests reach Python; the
payloads are hashed on the JVM side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tidemark.functions import keys
from tidemark.operators import sql_fragments as _sql

OUTPUT_SCHEMA = ("fetch_id long, bucket string, object_key string, fetched_at timestamp, "
                 "md5 string, status string")
STATE_SCHEMA = "last_fetched_micros long, last_md5 string, emitted boolean"


def _emit_changes(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    pdf = pd.concat(list(batches), ignore_index=True).sort_values(["landed_micros", "fetch_id"], kind="stable")
    if state.exists:
        last_micros, last_md5, emitted = state.get
    else:
        last_micros, last_md5, emitted = None, None, False
    micros = pdf["fetched_micros"].to_numpy(dtype=np.int64)
    floor = np.iinfo(np.int64).min if last_micros is None else last_micros
    # A row is taken when it is later than every row before it (the state's included).
    prior_max = np.maximum.accumulate(np.concatenate([[floor], micros]))[:-1]
    taken = pdf[micros > prior_max]
    if len(taken):
        prev = taken["md5"].shift(1).astype(object)
        prev.iloc[0] = last_md5
        emit = taken[prev.isna().to_numpy() | (taken["md5"] != prev).to_numpy()]
        status = np.full(len(emit), "modified", dtype=object)
        if not emitted and len(emit):
            status[0] = "new"
        out = pd.DataFrame({
            "fetch_id": emit["fetch_id"].to_numpy(), "bucket": key[0], "object_key": key[1],
            "fetched_at": pd.to_datetime(emit["fetched_micros"].to_numpy(), unit="us", utc=True),
            "md5": emit["md5"].to_numpy(), "status": status})
        state.update((int(taken["fetched_micros"].iloc[-1]), str(taken["md5"].iloc[-1]), bool(emitted or len(emit))))
        yield out


def change_stream(snapshots: DataFrame) -> DataFrame:
    """Streaming DataFrame of emitted changes per (bucket, object_key), from a stream of snapshots."""
    rows = keys.with_object_key(snapshots.filter(F.col("content").isNotNull())).select(
        "fetch_id", "bucket", "object_key", F.unix_micros("fetched_at").alias("fetched_micros"),
        F.unix_micros("landed_at").alias("landed_micros"), F.md5("content").alias("md5"))
    return rows.groupBy("bucket", "object_key").applyInPandasWithState(
        _emit_changes, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


# Checking SQL (DuckDB): the rows emitted once the whole table has been taken in landing order.
CHANGE_STREAM_SQL = f"""
WITH k AS (
    SELECT fetch_id, bucket, {_sql.object_key()} AS object_key, fetched_at, landed_at, md5(content) AS md5
    FROM snapshots WHERE content IS NOT NULL),
t AS (
    SELECT *, max(fetched_at) OVER (PARTITION BY bucket, object_key ORDER BY landed_at, fetch_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM k),
taken AS (
    SELECT *, lag(md5) OVER (PARTITION BY bucket, object_key ORDER BY landed_at, fetch_id) AS prev_md5
    FROM t WHERE prior IS NULL OR fetched_at > prior),
emitted AS (SELECT * FROM taken WHERE prev_md5 IS NULL OR prev_md5 <> md5)
SELECT fetch_id, bucket, object_key, fetched_at, md5,
       CASE WHEN row_number() OVER (PARTITION BY bucket, object_key ORDER BY landed_at, fetch_id) = 1
            THEN 'new' ELSE 'modified' END AS status
FROM emitted"""
