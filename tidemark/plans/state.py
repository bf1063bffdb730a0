"""A compact table of every storage key's newest payload, rolled forward as fetches land.

Each step reads the state of the step before and its own rows, and writes the
whole state anew under its own number. A step is there once Spark has marked its
folder as complete, and readers take the newest complete one, so they never see
half a state. A stopped step is repeated from the same input and counts nothing
twice. States of older steps are not read again and may be deleted at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import fetch_log
from tidemark.operators import sql_fragments as _sql
from tidemark.plans import store

KEY = ["bucket", "object_key"]
SCHEMA = ("bucket string, object_key string, dataset_name string, "
          "newest struct<fetched_at: timestamp, fetch_id: long, md5: string, size: long>, n_fetches long, changed_at date")


def steps_done(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete states."""
    steps = sorted(int(step) for step in store.partition_values(spark, root, "step"))
    return [step for step in steps if store.path_exists(spark, f"{root}/step={step}/_SUCCESS")]


def state(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The newest complete state, or the newest one of a step ``before`` the given."""
    steps = [s for s in steps_done(spark, root) if before is None or s < before]
    if not steps:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(f"{root}/step={steps[-1]}")


def summarise(rows: DataFrame) -> DataFrame:
    """Per key of keyed, fingerprinted fetches: the newest one and their number."""
    newest = F.struct("fetched_at", "fetch_id", "md5", "size")
    return rows.groupBy(*KEY).agg(F.max(newest).alias("newest"), F.count("*").alias("n_fetches"),
                                  F.max_by("dataset_name", newest).alias("dataset_name"))


def roll_forward(spark: SparkSession, landed: DataFrame, root: str, step: int, day) -> None:
    """Write the state after ``step``, whose rows have ``landed`` and whose changes are dated ``day``.

    Failed fetches don't count. A late fetch is counted, but only one with a
    greater fetch time, then fetch id replaces a key's newest payload.
    """
    new = summarise(fetch_log.fetches(landed, with_keys=True).filter(~F.col("failed"))).select(
        *KEY, F.struct("newest", "n_fetches", "dataset_name").alias("new"))
    old = state(spark, root, step).select(*KEY, F.struct("newest", "n_fetches", "dataset_name", "changed_at").alias("old"))
    newest = F.greatest("old.newest", "new.newest")
    changed = ~F.col("old.newest.md5").eqNullSafe(newest["md5"])
    merged = old.join(new, KEY, "full_outer").select(
        *KEY, F.when(newest == F.col("new.newest"), F.col("new.dataset_name")).otherwise(F.col("old.dataset_name")).alias("dataset_name"),
        newest.alias("newest"), (F.coalesce("old.n_fetches", F.lit(0)) + F.coalesce("new.n_fetches", F.lit(0))).alias("n_fetches"),
        F.when(changed, F.lit(day).cast("date")).otherwise(F.col("old.changed_at")).alias("changed_at"))
    merged.write.mode("overwrite").parquet(f"{root}/step={step}")


def roll_forward_months(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Take every month of a landing folder (``landed_month=yyyy-MM-dd``) that has no state yet, in order."""
    months = store.partition_values(spark, landing, "landed_month")
    done = steps_done(spark, root)
    for month in months:
        step = int(month.replace("-", ""))
        if step not in done:
            roll_forward(spark, spark.read.parquet(f"{landing}/landed_month={month}"), root, step, month)
    return state(spark, root).select(*KEY, "newest.fetch_id", "newest.md5", "n_fetches", F.col("changed_at").alias("changed_month"))


# Checking SQL (DuckDB): the state after the last month.
ROLL_FORWARD_SQL = f"""
WITH {_sql.FETCHES_CTE},
ok AS (SELECT *, date_trunc('month', landed_at AT TIME ZONE 'UTC')::DATE AS month FROM fetches WHERE NOT failed),
months AS (SELECT DISTINCT month FROM ok),
after AS (
    SELECT m.month, o.bucket, o.object_key, arg_max(o.md5, (o.fetched_at, o.fetch_id)) AS md5,
           arg_max(o.fetch_id, (o.fetched_at, o.fetch_id)) AS fetch_id, count(*)::BIGINT AS n_fetches
    FROM months m JOIN ok o ON o.month <= m.month GROUP BY ALL),
steps AS (SELECT *, lag(md5) OVER (PARTITION BY bucket, object_key ORDER BY month) AS before FROM after)
SELECT bucket, object_key, arg_max(fetch_id, month) AS fetch_id, arg_max(md5, month) AS md5, max(n_fetches) AS n_fetches,
       max(month) FILTER (WHERE before IS NULL OR before <> md5) AS changed_month
FROM steps GROUP BY ALL"""
