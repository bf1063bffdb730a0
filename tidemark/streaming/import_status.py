"""Per-revision import status kept current while the job-polling log streams in.

A streaming aggregation keeps, per job, its revisions and the first end event by
(seq, event_id); ``min`` makes it indifferent to arrival order and repeated
events, and an event after a job's end event cannot displace it. Each
micro-batch appends the updated jobs to a job table, then recomputes and
appends the status of the revisions it touched. The newest status row per
revision is its current status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import fetch_log
from tidemark.operators.imports import END_STATES
from tidemark.plans import store

JOBS_SCHEMA = T.StructType([T.StructField("revision_id", T.StringType()), T.StructField("job_id", T.StringType()),
                            T.StructField("end_state", T.StringType()), T.StructField("run_id", T.LongType())])
STATUS_SCHEMA = T.StructType([T.StructField("revision_id", T.StringType()), T.StructField("n_jobs", T.LongType()),
                              T.StructField("n_completed", T.LongType()), T.StructField("n_failed", T.LongType()),
                              T.StructField("n_pending", T.LongType()), T.StructField("state", T.StringType()),
                              T.StructField("run_id", T.LongType())])


def job_end_updates(events: DataFrame) -> DataFrame:
    """Streaming aggregation of each job's first end event; run with output mode ``update``."""
    is_end = F.col("state").isin(*END_STATES)
    return (events.groupBy("job_id")
            .agg(F.min(F.when(is_end, F.struct("seq", "event_id", "state"))).alias("end"),
                 F.collect_set(F.struct("revision_id")).alias("revisions"))
            .select("job_id", F.col("end.state").alias("end_state"), F.explode("revisions").alias("revision"))
            .select("revision.revision_id", "job_id", "end_state"))


def rollup(jobs: DataFrame) -> DataFrame:
    out = jobs.groupBy("revision_id").agg(
        F.count("*").alias("n_jobs"),
        F.count_if(F.col("end_state") == "COMPLETED").alias("n_completed"),
        F.count_if(F.col("end_state") == "ERROR").alias("n_failed"),
        F.count_if(F.col("end_state").isNull()).alias("n_pending"))
    state = (F.when(F.col("n_failed") > 0, F.lit("failed"))
             .when(F.col("n_completed") == F.col("n_jobs"), F.lit("complete")).otherwise(F.lit("pending")))
    return out.withColumn("state", state)


class StatusTableWriter:
    """``foreachBatch`` handler maintaining the job and revision status tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store.write(batch, self.root, "jobs", batch_id)
        jobs = store.read(self.spark, self.root, "jobs", JOBS_SCHEMA).filter(F.col("run_id") <= batch_id)
        current = fetch_log.latest_by(jobs, ["revision_id", "job_id"], [F.col("run_id")])
        touched = jobs.filter(F.col("run_id") == batch_id).select("revision_id").distinct()
        status = rollup(current.join(touched, "revision_id", "left_semi"))
        store.write(status, self.root, "status", batch_id)


def current_status(spark: SparkSession, root: str) -> DataFrame:
    """The newest status row of every revision."""
    status = store.read(spark, root, "status", STATUS_SCHEMA)
    return fetch_log.latest_by(status, ["revision_id"], [F.col("run_id")]).drop("run_id")
