"""Consuming a landing folder that fills step by step, with every fetch counted once.

Two streaming queries read the folder, each with its own checkpoint. One keeps a
ledger of the fetches taken, the other is the change stream, whose per-key state
outlives every restart. The offsets are then read off the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import calendar
from tidemark.plans import store
from tidemark.streaming import change_stream, runner

LEDGER_SCHEMA = "fetch_id long, landed_month date, run_id long"


class LedgerWriter:
    """``foreachBatch`` handler that records which fetches were taken, each once.

    A fetch that lands again has the same landing time, so a micro-batch
    compares its rows with those months of the ledger that it has rows of.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        month = F.trunc(calendar.utc_date(F.col("landed_at")), "month")
        rows = batch.select("fetch_id", month.alias("landed_month")).distinct()
        ledger = store.read(self.spark, self.root, "ledger", LEDGER_SCHEMA).filter(F.col("run_id") < batch_id)
        months = [r["landed_month"] for r in rows.select("landed_month").distinct().collect()]
        known = ledger.filter(F.col("landed_month").isin(months)).select("fetch_id")
        store.write(rows.join(known, "fetch_id", "left_anti"), self.root, "ledger", batch_id)


def consume(spark: SparkSession, landing: str, root: str) -> None:
    """Take all files that have arrived since the last call, then stop."""
    ledger = runner.start_foreach_batch(runner.read_stream(spark, landing, "snapshots"), LedgerWriter(spark, root),
                                        f"{root}/ledger_checkpoint")
    changes = runner.start_to_parquet(change_stream.change_stream(runner.read_stream(spark, landing, "snapshots")),
                                      f"{root}/changes", f"{root}/changes_checkpoint")
    ledger.awaitTermination()
    changes.awaitTermination()


def monthly_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Per landing month: offsets of its first and after its last fetch, and how many of its fetches brought a change."""
    ledger = store.read(spark, root, "ledger", LEDGER_SCHEMA)
    changed = spark.read.parquet(f"{root}/changes").select("fetch_id", F.lit(1).alias("changed"))
    months = ledger.join(changed, "fetch_id", "left").groupBy("landed_month").agg(
        F.count("*").alias("n"), F.count("changed").alias("n_changes"))
    end = F.sum("n").over(Window.orderBy("landed_month"))
    return months.select("landed_month", (end - F.col("n")).alias("start_offset"), end.alias("end_offset"), "n_changes")


# Checking SQL (DuckDB): offsets once all steps have been taken.
MONTHLY_OFFSETS_SQL = f"""
WITH emitted AS ({change_stream.CHANGE_STREAM_SQL}),
months AS (
    SELECT date_trunc('month', s.landed_at AT TIME ZONE 'UTC')::DATE AS landed_month, count(*)::BIGINT AS n,
           count(e.fetch_id)::BIGINT AS n_changes
    FROM (SELECT DISTINCT fetch_id, landed_at FROM snapshots) s LEFT JOIN emitted e USING (fetch_id) GROUP BY 1)
SELECT landed_month, (sum(n) OVER (ORDER BY landed_month) - n)::BIGINT AS start_offset,
       (sum(n) OVER (ORDER BY landed_month))::BIGINT AS end_offset, n_changes
FROM months"""
