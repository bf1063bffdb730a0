"""Payload size statistics and distinct-payload counts, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import fetch_log
from tidemark.operators import sql_fragments as _sql

# Relative standard deviation of the distinct-count sketch; well inside a 5 % error budget.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error about 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000


def successful_payloads(snapshots: DataFrame) -> DataFrame:
    return fetch_log.fetches(snapshots).filter(~F.col("failed"))


def payload_size_stats(snapshots: DataFrame) -> DataFrame:
    """Exact count, min, max, mean, and nearest-rank median and 95th percentile of payload size per dataset.

    Sizes are first counted per (dataset, size), so the ordered pass that
    finds the percentiles runs over distinct sizes rather than over fetches.
    """
    rows = successful_payloads(snapshots)
    hist = rows.groupBy("dataset_name", "size").agg(F.count("*").alias("_n"))
    w = Window.partitionBy("dataset_name").orderBy("size").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("dataset_name")
    cum = hist.withColumn("_cum", F.sum("_n").over(w)).withColumn("_total", F.sum("_n").over(total))
    pct = cum.groupBy("dataset_name").agg(
        F.min(F.when(F.col("_cum") * 100 >= F.col("_total") * 50, F.col("size"))).alias("p50_size"),
        F.min(F.when(F.col("_cum") * 100 >= F.col("_total") * 95, F.col("size"))).alias("p95_size"))
    basic = rows.groupBy("dataset_name").agg(
        F.count("*").alias("n_payloads"), F.min("size").alias("min_size"), F.max("size").alias("max_size"),
        F.avg("size").alias("mean_size"))
    return basic.join(pct, "dataset_name").select(
        "dataset_name", "n_payloads", "min_size", "max_size", "mean_size", "p50_size", "p95_size")


def payload_size_quantiles_approx(snapshots: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of payload size per dataset (mergeable sketch)."""
    rows = successful_payloads(snapshots)
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("dataset_name").agg(F.count("*").alias("n_payloads"), q.alias("_q"))
            .select("dataset_name", "n_payloads", F.col("_q")[0].cast("long").alias("p50_size"),
                    F.col("_q")[1].cast("long").alias("p90_size"), F.col("_q")[2].cast("long").alias("p99_size")))


def distinct_payloads(snapshots: DataFrame) -> DataFrame:
    """Per dataset: fetched payloads, distinct contents (by digest and length) and sources."""
    rows = successful_payloads(snapshots)
    return rows.groupBy("dataset_name").agg(
        F.count("*").alias("n_payloads"),
        F.count_distinct("md5", "size").alias("n_distinct"),
        F.count_distinct("source_id").alias("n_sources"))


def distinct_payloads_approx(snapshots: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct contents per dataset and, with a null dataset_name, over all datasets."""
    rows = successful_payloads(snapshots).select("dataset_name", F.concat_ws(":", "md5", F.col("size").cast("string")).alias("_c"))
    return (rows.rollup("dataset_name").agg(F.approx_count_distinct("_c", rsd).alias("n_distinct_est"),
                                           F.grouping_id().alias("_g"))
            .select("dataset_name", F.col("n_distinct_est").cast("long")))


# Checking SQL (DuckDB, over views named like the tables) stating what each exact query returns.
PAYLOAD_SIZE_STATS_SQL = f"""
WITH {_sql.FETCHES_CTE},
r AS (SELECT dataset_name, size, row_number() OVER (PARTITION BY dataset_name ORDER BY size) AS rn,
             count(*) OVER (PARTITION BY dataset_name) AS n
      FROM fetches WHERE NOT failed)
SELECT dataset_name, count(*)::BIGINT AS n_payloads, min(size) AS min_size, max(size) AS max_size,
       avg(size) AS mean_size, min(size) FILTER (WHERE rn * 100 >= n * 50) AS p50_size,
       min(size) FILTER (WHERE rn * 100 >= n * 95) AS p95_size
FROM r GROUP BY dataset_name"""

DISTINCT_PAYLOADS_SQL = f"""
WITH {_sql.FETCHES_CTE}
SELECT dataset_name, count(*)::BIGINT AS n_payloads, count(DISTINCT md5 || ':' || size)::BIGINT AS n_distinct,
       count(DISTINCT source_id)::BIGINT AS n_sources
FROM fetches WHERE NOT failed GROUP BY dataset_name"""
