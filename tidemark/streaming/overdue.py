"""Streaming alert for requests to join a product that got no reply in time.

Revisions and receipts are read as one stream. Each micro-batch writes the open
requests anew, together with receipts that may belong to revisions still to
come, and reads only what the micro-batch before wrote. A request is forgotten
once it is answered or reported. Time moves on with the slower of the two
inputs, so a receipt is never missed because its file came later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import catalog
from tidemark.plans import store
from tidemark.streaming import runner

MAX_WAIT = "3 days"
OPEN_SCHEMA = "revision_id string, dataset_name string, created_at timestamp, received_at timestamp"
CLOCK_SCHEMA = "created_at timestamp, received_at timestamp"
ALERT_SCHEMA = "revision_id string, dataset_name string, created_at timestamp, due_at timestamp, run_id long"


def requests_and_receipts(revisions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Both streams in one: revisions have a creation time, receipts a time of arrival."""
    no_time = F.lit(None).cast("timestamp")
    return revisions.select("revision_id", "dataset_name", "finalized", "created_at", no_time.alias("received_at")).union(
        receipts.select("revision_id", F.lit(None).cast("string"), F.lit(None).cast("boolean"), no_time, "received_at"))


class OverdueWriter:
    """``foreachBatch`` handler that keeps open requests and adds alerts under ``root``."""

    def __init__(self, spark: SparkSession, root: str, data_sets: DataFrame, max_wait: str = MAX_WAIT):
        self.spark = spark
        self.root = root
        self.linked = data_sets.filter(catalog.has_product(F.col("product_id"))).select("dataset_name").distinct()
        self.max_wait = F.expr(f"interval {max_wait}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        clock = (batch.select("created_at", "received_at").union(store.read_last(self.spark, self.root, "clock", CLOCK_SCHEMA, batch_id))
                 .agg(F.max("created_at").alias("created_at"), F.max("received_at").alias("received_at")))
        created, received = clock.first()
        store.write(clock, self.root, "clock", batch_id)
        columns = ["revision_id", "dataset_name", "created_at", "received_at"]
        new = batch.filter("received_at is not null or finalized").select(*columns)
        requests = new.filter("created_at is not null").join(self.linked, "dataset_name", "left_semi").select(*columns)
        before = store.read_last(self.spark, self.root, "open", OPEN_SCHEMA, batch_id)
        rows = (requests.union(new.filter("received_at is not null")).union(before)
                .groupBy("revision_id").agg(F.max("dataset_name").alias("dataset_name"), F.max("created_at").alias("created_at"),
                                            F.min("received_at").alias("received_at")))
        due = F.col("created_at") + self.max_wait
        waiting = F.col("created_at").isNotNull() & (F.col("received_at").isNull() | (F.col("received_at") > due))
        reached = F.least(F.lit(created), F.lit(received)) if created and received else F.lit(None).cast("timestamp")
        overdue = waiting & F.coalesce(due <= reached, F.lit(False))
        store.write(rows.filter(overdue).select("revision_id", "dataset_name", "created_at", due.alias("due_at")),
                    self.root, "alerts", batch_id)
        # No revision is created after its receipt, so a receipt is kept only until revisions of its time have been taken.
        early = F.col("created_at").isNull() & (F.col("received_at") >= F.lit(created)) if created else F.col("created_at").isNull()
        store.write(rows.filter((waiting & ~overdue) | early), self.root, "open", batch_id)


def overdue_change_sets(spark: SparkSession, revisions: DataFrame, receipts: DataFrame, data_sets: DataFrame, root: str,
                        max_wait: str = MAX_WAIT) -> DataFrame:
    """Take what has arrived in both streams since the last call; returns all alerts so far."""
    runner.run_foreach_batch(requests_and_receipts(revisions, receipts), OverdueWriter(spark, root, data_sets, max_wait),
                             f"{root}/checkpoint")
    return store.read(spark, root, "alerts", ALERT_SCHEMA).drop("run_id")


# Checking SQL (DuckDB): the alerts once both tables have been taken whole.
OVERDUE_CHANGE_SETS_SQL = """
SELECT r.revision_id, r.dataset_name, r.created_at, r.created_at + INTERVAL 3 DAY AS due_at
FROM revisions r JOIN data_sets d USING (dataset_name)
WHERE r.finalized AND d.product_id IS NOT NULL AND d.product_id NOT IN ('', 'blank')
  AND NOT EXISTS (SELECT 1 FROM change_set_receipts c
                  WHERE c.revision_id = r.revision_id AND c.received_at <= r.created_at + INTERVAL 3 DAY)
  AND r.created_at + INTERVAL 3 DAY <= least((SELECT max(created_at) FROM revisions), (SELECT max(received_at) FROM change_set_receipts))
  AND EXISTS (SELECT 1 FROM change_set_receipts)"""
