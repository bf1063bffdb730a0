"""Download source URLs on executors, with retries, and stage the bodies once.

Each task fetches the URLs of its partition. A failed attempt is retried up
to ``attempts`` times, sleeping ``backoff_s * attempt`` seconds after the
failure of attempt number ``attempt`` (counting from 0), and both opening the
URL and reading the body are inside the retry. The body is kept untouched.
Because a re-executed task could download different bytes, the result is
written to Parquet once (:func:`stage_fetches`) and every later step (hashing,
writing, publishing) reads the staged copy.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_ATTEMPTS = 5
DEFAULT_BACKOFF_S = 0.2
DEFAULT_TIMEOUT_S = 60.0

FETCH_SCHEMA = ("source_id long, content binary, attempts int, failed boolean, error string, http_status int, "
                "fetched_at timestamp")

Response = tuple[bytes, int | None]


def url_opener(timeout_s: float = DEFAULT_TIMEOUT_S) -> Callable[[str], Response]:
    """Reads a URL's body and HTTP status (null for files)."""
    def open_url(url: str) -> Response:
        with urllib.request.urlopen(url, timeout=timeout_s) as response:
            return response.read(), response.status
    return open_url


def fetch_with_retries(url: str, opener: Callable[[str], Response], attempts: int = DEFAULT_ATTEMPTS,
                       backoff_s: float = DEFAULT_BACKOFF_S, sleep=time.sleep) -> tuple[Response | None, int, Exception | None]:
    """``(response, attempts made, last error)``; the response is None when every attempt failed."""
    error = None
    for attempt in range(attempts):
        try:
            return opener(url), attempt + 1, None
        except Exception as exc:  # every failure is retried, as the source servers are flaky
            error = exc
            sleep(backoff_s * attempt)
    return None, attempts, error


def fetch_sources(sources: DataFrame, attempts: int = DEFAULT_ATTEMPTS, backoff_s: float = DEFAULT_BACKOFF_S,
                  timeout_s: float = DEFAULT_TIMEOUT_S, partitions: int | None = None,
                  opener: Callable[[str], Response] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fetch the ``url`` of every ``source_id`` row: ``FETCH_SCHEMA``, then the columns to ``keep``.

    Each body is handed on as soon as it is there, so a task holds one at a time.
    """
    open_url = opener or url_opener(timeout_s)

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (source_id, url) in enumerate(zip(batch["source_id"].to_pylist(), batch["url"].to_pylist())):
                response, tries, error = fetch_with_retries(url, open_url, attempts, backoff_s)
                body, status = response or (None, getattr(error, "code", None))
                message = None if response else f"{type(error).__name__}: {error}"
                yield pa.RecordBatch.from_pydict({
                    "source_id": pa.array([source_id], pa.int64()),
                    "content": pa.array([body], pa.binary()),
                    "attempts": pa.array([tries], pa.int32()),
                    "failed": pa.array([response is None], pa.bool_()),
                    "error": pa.array([message], pa.string()),
                    "http_status": pa.array([status], pa.int32()),
                    "fetched_at": pa.array([dt.datetime.now(dt.timezone.utc)], pa.timestamp("us", "UTC")),
                    **{name: batch[name].slice(i, 1) for name in keep},
                })

    rows = sources.select("source_id", "url", *[c for c in keep if c != "url"])
    if partitions:
        rows = rows.repartition(partitions, "source_id")
    kept = [f"`{name}` {sources.schema[name].dataType.simpleString()}" for name in keep]
    return rows.mapInArrow(fetch_batches, ", ".join([FETCH_SCHEMA, *kept]))


def stage_fetches(spark: SparkSession, fetched: DataFrame, path: str) -> DataFrame:
    """Write fetched bodies once and return the staged copy, which all later steps read."""
    fetched.write.mode("overwrite").parquet(path)
    return spark.read.schema(fetched.schema).parquet(path)


def fetch_report(staged: DataFrame) -> DataFrame:
    """Per source: MD5 and size of the body (null on failure), attempts, failed flag and error."""
    return staged.select("source_id", F.md5("content").alias("md5"), F.length("content").cast("long").alias("size"),
                         "attempts", "failed", "error")
