"""One run from URL to revision: download every source, then publish what changed.

The downloads are written once, in the form of the fetch log, and every later
step reads that copy. A run that is started again after its downloads were
complete goes on with them, since the sources may send other bytes by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import digests
from tidemark.plans import refresh, store
from tidemark.schemas import SNAPSHOTS
from tidemark.sources import fetch


def download(spark: SparkSession, asset_sources: DataFrame, root: str, run_id: int, **options) -> DataFrame:
    """Every source's download of the run as fetch-log rows; the fetch id is the source id.

    ``options`` go to :func:`tidemark.sources.fetch.fetch_sources`.
    """
    path = f"{root}/downloads/run_id={run_id}"
    if not store.path_exists(spark, f"{path}/_SUCCESS"):
        options.setdefault("partitions", 4 * spark.sparkContext.defaultParallelism)
        fetched = fetch.fetch_sources(asset_sources, keep=("dataset_name", "asset_name", "bucket", "url"), **options)
        rows = fetched.withColumns({"fetch_id": F.col("source_id"), "landed_at": F.col("fetched_at")})
        fetch.stage_fetches(spark, rows.select(*SNAPSHOTS.names), path)
    return spark.read.schema(SNAPSHOTS).parquet(path)


def fetch_and_publish(spark: SparkSession, asset_sources: DataFrame, data_sets: DataFrame, stored_objects: DataFrame,
                      products: DataFrame, root: str, run_at, run_id: int, part_size: int = digests.DEFAULT_PART_SIZE,
                      **options) -> DataFrame:
    """Download, compare, write and commit; one row per dataset with a source.

    A download that failed blocks only its own dataset. ``comment`` is that of
    the committed revision, null for datasets that were not revised.
    """
    fetched = download(spark, asset_sources, root, run_id, **options)
    plan = refresh.prepare_run(spark, fetched, stored_objects, data_sets, root, run_id, part_size)
    summary = refresh.publish(spark, fetched, plan, data_sets, products, root, run_at, run_id)
    committed = store.visible_revisions(spark, root).filter(F.col("run_id") == run_id).select("dataset_name", "comment")
    return summary.join(committed, "dataset_name", "left").select(
        "dataset_name", "n_assets", "n_changed", "n_failed", F.col("comment").isNotNull().alias("revised"), "comment")
