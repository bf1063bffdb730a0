"""Import-job polling log roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import calendar

# States that end a job; any other state (CANCELLED and TIMED_OUT included) leaves it pending.
END_STATES = ("COMPLETED", "ERROR")


def job_end_events(events: DataFrame) -> DataFrame:
    """Per job: its first end event by seq, then event_id (``end_state``, ``ended_at``), and poll statistics.

    Repeated events (equal event_id) count once.
    """
    ev = events.dropDuplicates(["event_id"])
    is_end = F.col("state").isin(*END_STATES)
    first_end = F.min(F.when(is_end, F.struct("seq", "event_id", "state", "observed_at")))
    return (ev.groupBy("job_id")
            .agg(F.min("revision_id").alias("revision_id"),
                 F.min("observed_at").alias("first_seen_at"),
                 F.count("*").alias("n_polls"),
                 first_end.alias("_end"))
            .select("job_id", "revision_id", "first_seen_at",
                    F.col("_end.state").alias("end_state"), F.col("_end.observed_at").alias("ended_at"),
                    "n_polls"))


def rollup_jobs(job_revisions: DataFrame, job_ends: DataFrame) -> DataFrame:
    """Per revision: jobs, completed, failed and pending, and the overall state."""
    jobs = job_revisions.join(job_ends.select("job_id", "end_state"), "job_id", "left")
    out = jobs.groupBy("revision_id").agg(
        F.count_distinct("job_id").alias("n_jobs"),
        F.count_if(F.col("end_state") == "COMPLETED").alias("n_completed"),
        F.count_if(F.col("end_state") == "ERROR").alias("n_failed"),
        F.count_if(F.col("end_state").isNull()).alias("n_pending"))
    state = (F.when(F.col("n_failed") > 0, F.lit("failed"))
             .when(F.col("n_completed") == F.col("n_jobs"), F.lit("complete"))
             .otherwise(F.lit("pending")))
    return out.withColumn("state", state)


def import_status(events: DataFrame) -> DataFrame:
    """Roll the polling log up per revision: failed, complete or pending."""
    job_revisions = events.select("revision_id", "job_id").distinct()
    return rollup_jobs(job_revisions, job_end_events(events))


def import_job_durations(events: DataFrame) -> DataFrame:
    """Per job: first sighting, end state and time, polls and run time."""
    ends = job_end_events(events)
    return ends.select("job_id", "revision_id", "first_seen_at", "end_state", "ended_at", "n_polls",
                       calendar.seconds_between(F.col("first_seen_at"), F.col("ended_at")).alias("duration_seconds"))


# Checking SQL (DuckDB, over views named like the tables) stating what each query returns.
IMPORT_STATUS_CTE = """ev AS (SELECT DISTINCT ON (event_id) * FROM import_job_events ORDER BY event_id),
job_ends AS (
    SELECT job_id, state AS end_state, observed_at AS ended_at FROM ev WHERE state IN ('COMPLETED', 'ERROR')
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY seq, event_id) = 1),
import_state AS (
    SELECT revision_id, n_jobs, n_completed, n_failed, n_pending,
           CASE WHEN n_failed > 0 THEN 'failed' WHEN n_completed = n_jobs THEN 'complete' ELSE 'pending' END AS state
    FROM (SELECT jr.revision_id, count(DISTINCT jr.job_id)::BIGINT AS n_jobs,
                 count(*) FILTER (WHERE e.end_state = 'COMPLETED')::BIGINT AS n_completed,
                 count(*) FILTER (WHERE e.end_state = 'ERROR')::BIGINT AS n_failed,
                 count(*) FILTER (WHERE e.end_state IS NULL)::BIGINT AS n_pending
          FROM (SELECT DISTINCT revision_id, job_id FROM ev) jr LEFT JOIN job_ends e USING (job_id)
          GROUP BY jr.revision_id))"""

IMPORT_STATUS_SQL = f"""
WITH {IMPORT_STATUS_CTE}
SELECT * FROM import_state"""

IMPORT_JOB_DURATIONS_SQL = f"""
WITH {IMPORT_STATUS_CTE}
SELECT j.job_id, j.revision_id, j.first_seen_at, e.end_state, e.ended_at, j.n_polls,
       (epoch_us(e.ended_at) - epoch_us(j.first_seen_at)) / 1000000.0 AS duration_seconds
FROM (SELECT job_id, min(revision_id) AS revision_id, min(observed_at) AS first_seen_at, count(*)::BIGINT AS n_polls
      FROM ev GROUP BY job_id) j
LEFT JOIN job_ends e USING (job_id)"""
