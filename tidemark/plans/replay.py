"""Backfill: replay every weekly run over the fetch history from an empty store.

A run commits a dataset when the dataset has a new or modified fetch and no
failed one (a key shared by two sources fails both); committed
datasets write their changed payloads, others write nothing and retry later.

The replay needs no loop over runs. Call a run *eligible* for a dataset when
it has no failed fetch. After an eligible run the store holds, for every key
the run fetched, exactly the bytes of that fetch: either the run committed and
wrote every changed payload, or it found nothing changed. Runs that are not
eligible write nothing. So the stored bytes a run compares a key with are
those of the key's fetch in its previous eligible run, which one window per
key finds; all runs and keys are evaluated at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import fetch_log
from tidemark.operators import sql_fragments as _sql

FIRST_RUN = dt.datetime(2025, 1, 3, 12, 0, tzinfo=dt.timezone.utc)
WEEK_MICROS = 7 * 86_400_000_000


def assign_runs(snapshots: DataFrame, first_run=FIRST_RUN) -> DataFrame:
    """Each fetch with the weekly run whose window ``(run_at - 7 days, run_at]`` holds it."""
    first_micros = int(first_run.timestamp() * 1_000_000)
    offset = F.unix_micros(F.col("fetched_at")) - F.lit(first_micros)
    run_idx = F.ceil(offset / F.lit(float(WEEK_MICROS))).cast("long")
    rows = fetch_log.fetches(snapshots, with_keys=True).withColumn("run_idx", run_idx).filter(F.col("run_idx") >= 0)
    return rows.withColumn("run_at", F.timestamp_micros(F.lit(first_micros) + F.col("run_idx") * F.lit(WEEK_MICROS)))


def replayed_assets(snapshots: DataFrame, first_run=FIRST_RUN) -> DataFrame:
    """The fetches of every eligible run, with ``changed`` where the store held other bytes, and ``stored_at``.

    ``stored_at`` is the run that wrote the bytes which the store holds for the key after this run.
    """
    runs = fetch_log.latest_by(assign_runs(snapshots, first_run), ["source_id", "run_idx"], fetch_log.fetch_order())
    key = Window.partitionBy("run_idx", "bucket", "object_key")
    runs = runs.withColumn("_collision", F.min("source_id").over(key) != F.max("source_id").over(key))
    # Eligibility per (run, dataset) is an aggregate with map-side combining, so a dataset holding a
    # large share of the sources is not gathered into one window partition.
    blocked = (runs.groupBy("run_idx", "dataset_name")
               .agg(F.bool_or(F.col("failed") | F.col("_collision")).alias("_blocked"))
               .filter(F.col("_blocked")).select("run_idx", "dataset_name"))
    eligible = runs.join(blocked, ["run_idx", "dataset_name"], "left_anti")
    history = Window.partitionBy("bucket", "object_key").orderBy("run_idx", "fetch_id")
    return (eligible.withColumn("_prev_md5", F.lag("md5").over(history))
            .withColumn("_prev_size", F.lag("size").over(history))
            .withColumn("changed", F.col("_prev_md5").isNull() | (F.col("_prev_md5") != F.col("md5"))
                        | (F.col("_prev_size") != F.col("size")))
            .withColumn("stored_at", F.max(F.when(F.col("changed"), F.col("run_at"))).over(history))
            .drop("_prev_md5", "_prev_size", "_collision"))


def replay_weekly_runs(snapshots: DataFrame, first_run=FIRST_RUN) -> DataFrame:
    """Revisions committed by replaying every weekly run: ``run_at, dataset_name, n_assets, n_changed``."""
    per_run = replayed_assets(snapshots, first_run).groupBy("run_at", "dataset_name").agg(
        F.count("*").alias("n_assets"), F.count_if(F.col("changed")).alias("n_changed"))
    return per_run.filter(F.col("n_changed") > 0)


def reclaimable_payloads(snapshots: DataFrame, keep_from, first_run=FIRST_RUN) -> DataFrame:
    """Every payload version that the replayed runs stored, and whether it could go with the revisions before ``keep_from``.

    The newest revision of a dataset is kept whatever its age. A version is
    ``reclaimable`` when none of the ``n_revisions`` that are kept lists it.
    Nothing is deleted.
    """
    assets = fetch_log.materialize(replayed_assets(snapshots, first_run).select(
        "run_at", "dataset_name", "bucket", "object_key", "md5", "changed", "stored_at"))
    committed = assets.filter("changed").select("dataset_name", "run_at").distinct()
    newest = committed.groupBy("dataset_name").agg(F.max("run_at").alias("newest"))
    kept = (committed.join(newest, "dataset_name")
            .select("dataset_name", "run_at", ((F.col("run_at") >= F.lit(keep_from).cast("timestamp"))
                                               | (F.col("run_at") == F.col("newest"))).alias("kept")))
    return (assets.join(kept, ["dataset_name", "run_at"]).groupBy(F.col("stored_at").alias("run_at"), "bucket", "object_key")
            .agg(F.max(F.when(F.col("changed"), F.col("md5"))).alias("md5"), F.count_if("kept").alias("n_revisions"))
            .withColumn("reclaimable", F.col("n_revisions") == 0))


# Checking SQL (DuckDB): the replay stated with the eligible-run property described above.
REPLAY_WEEKLY_RUNS_SQL = f"""
WITH {_sql.FETCHES_CTE},
runs AS (
    SELECT *, ceil((epoch_us(fetched_at) - epoch_us(TIMESTAMPTZ '2025-01-03 12:00:00+00')) / 604800000000.0)::BIGINT
              AS run_idx
    FROM fetches),
rf AS (SELECT * FROM runs WHERE run_idx >= 0
       QUALIFY row_number() OVER (PARTITION BY source_id, run_idx ORDER BY fetched_at DESC, fetch_id DESC) = 1),
c AS (SELECT *, min(source_id) OVER k <> max(source_id) OVER k AS collision
      FROM rf WINDOW k AS (PARTITION BY run_idx, bucket, object_key)),
e AS (SELECT * FROM c QUALIFY NOT bool_or(failed OR collision) OVER (PARTITION BY run_idx, dataset_name)),
ch AS (SELECT *, (lag(md5) OVER h IS NULL OR lag(md5) OVER h <> md5 OR lag(size) OVER h <> size) AS changed
       FROM e WINDOW h AS (PARTITION BY bucket, object_key ORDER BY run_idx, fetch_id))
SELECT TIMESTAMPTZ '2025-01-03 12:00:00+00' + run_idx * INTERVAL 7 DAY AS run_at, dataset_name,
       count(*)::BIGINT AS n_assets, count(*) FILTER (WHERE changed)::BIGINT AS n_changed
FROM ch GROUP BY ALL HAVING count(*) FILTER (WHERE changed) > 0"""
