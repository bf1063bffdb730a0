"""Streaming weekly ingest volume per dataset with bounded lateness.

Rows are taken in landing order. One fetched more than 21 days before the
newest fetch taken so far is dropped, and a repeated fetch counts once. A
watermark moves only between micro-batches, so each micro-batch applies the
rule itself: from the newest fetch of earlier micro-batches, of earlier
minutes in this one, and of earlier rows within the minute. Each micro-batch
adds its counts to a table of weeks starting Monday 00:00 UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import calendar
from tidemark.operators import fetch_log
from tidemark.plans import store

ALLOWED_LATENESS_US = 21 * 24 * 3600 * 1_000_000

NEWEST_SCHEMA = "at long, run_id long"
TAKEN_SCHEMA = T.StructType([T.StructField("fetch_id", T.LongType()), T.StructField("dataset_name", T.StringType()),
                             T.StructField("fetched_at", T.TimestampType()), T.StructField("size", T.LongType()),
                             T.StructField("at", T.LongType()), T.StructField("run_id", T.LongType())])
WINDOWS_SCHEMA = T.StructType([T.StructField("week", T.DateType()), T.StructField("dataset_name", T.StringType()),
                               T.StructField("n_fetches", T.LongType()), T.StructField("n_failed", T.LongType()),
                               T.StructField("bytes", T.LongType()), T.StructField("run_id", T.LongType())])


def fetch_sizes(snapshots: DataFrame) -> DataFrame:
    """The stream's rows without their payloads; ``at`` is the fetch time in microseconds."""
    return snapshots.filter(F.col("fetched_at").isNotNull()).select(
        "fetch_id", "dataset_name", "fetched_at", "landed_at", F.length("content").cast("long").alias("size"),
        F.unix_micros("fetched_at").alias("at"))


def in_time(rows: DataFrame, newest: int | None) -> DataFrame:
    """Rows at most 21 days older than ``newest`` and than every row that landed before them."""
    minute = F.coalesce(F.unix_micros(F.date_trunc("minute", "landed_at")), F.lit(0)).alias("minute")
    rows = rows.select("*", minute)
    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (rows.groupBy("minute").agg(F.max("at").alias("top"))
               .select("minute", F.max("top").over(before).alias("earlier")))
    within = (Window.partitionBy("minute").orderBy("landed_at", "fetch_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    seen = F.greatest(F.lit(newest).cast("long"), F.col("earlier"), F.col("within"))
    return (rows.withColumn("within", F.max("at").over(within)).join(minutes, "minute")
            .filter(seen.isNull() | (F.col("at") >= seen - ALLOWED_LATENESS_US)))


def weekly_counts(rows: DataFrame) -> DataFrame:
    """Fetches, failures and bytes per week and dataset; the weeks are shifted from the Thursday of the epoch."""
    return (rows.groupBy(F.window("fetched_at", "7 days", "7 days", "4 days").alias("w"), "dataset_name")
            .agg(F.count("*").alias("n_fetches"),
                 F.count_if(F.col("size").isNull()).alias("n_failed"),
                 F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("bytes"))
            .select(calendar.utc_date(F.col("w.start")).alias("week"), "dataset_name", "n_fetches", "n_failed", "bytes"))


class VolumeTableWriter:
    """``foreachBatch`` handler keeping the taken fetches and the weekly counts under ``root``.

    A micro-batch reads only what earlier ones wrote and replaces only its own
    rows, so repeating it after a stop changes nothing. New rows are compared
    with the taken fetches of the last 21 days; a table of each micro-batch's
    newest fetch time tells which partitions hold them, and no other is read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        runs = store.read(self.spark, self.root, "newest", NEWEST_SCHEMA).filter(F.col("run_id") < batch_id).collect()
        newest = max((r["at"] for r in runs), default=None)
        fresh = in_time(fetch_log.materialize(batch), newest).dropDuplicates(["fetch_id"])
        if newest is not None:
            since = newest - ALLOWED_LATENESS_US
            taken = store.read(self.spark, self.root, "taken", TAKEN_SCHEMA)
            recent = taken.filter(F.col("run_id").isin([r["run_id"] for r in runs if r["at"] >= since]) & (F.col("at") >= since))
            fresh = fresh.join(recent.select("fetch_id"), "fetch_id", "left_anti")
        fresh = fetch_log.materialize(fresh.select("fetch_id", "dataset_name", "fetched_at", "size", "at"))
        store.write(fresh, self.root, "taken", batch_id)
        store.write(weekly_counts(fresh), self.root, "windows", batch_id)
        store.write(fresh.agg(F.max("at").alias("at")).filter("at is not null"), self.root, "newest", batch_id)


def current_volume(spark: SparkSession, root: str) -> DataFrame:
    """The counts of every week and dataset so far."""
    return (store.read(spark, root, "windows", WINDOWS_SCHEMA).groupBy("week", "dataset_name")
            .agg(*[F.sum(c).alias(c) for c in ("n_fetches", "n_failed", "bytes")]))


# Checking SQL (DuckDB): the weekly counts once the whole table has been taken in landing order.
# A row is dropped when its fetch time is more than 21 days before the greatest fetch time of the
# rows taken before it; a dropped row never raises that maximum, so a window over all earlier
# rows states it.
INGEST_VOLUME_STREAM_SQL = """
WITH ordered AS (
    SELECT *, max(fetched_at) OVER (ORDER BY landed_at, fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              AS prior_max
    FROM snapshots),
accepted AS (
    SELECT DISTINCT ON (fetch_id) * FROM ordered
    WHERE prior_max IS NULL OR fetched_at >= prior_max - INTERVAL 21 DAY ORDER BY fetch_id)
SELECT date_trunc('week', (fetched_at AT TIME ZONE 'UTC')::DATE)::DATE AS week, dataset_name,
       count(*)::BIGINT AS n_fetches, count(*) FILTER (WHERE content IS NULL)::BIGINT AS n_failed,
       coalesce(sum(octet_length(content)), 0)::BIGINT AS bytes
FROM accepted GROUP BY ALL"""
