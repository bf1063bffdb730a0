"""Streaming refresh: consume snapshots as they land and commit revisions only on real change.

Each micro-batch is one run of the store protocol (see
:mod:`tidemark.plans.store`), with the batch id as ``run_id``:

1. the batch's fetch digests are appended to ``fetch_digests``;
2. each key's newest fetch in the batch is compared with the ``state`` that the
   run before wrote: one row per key with its last published payload and the
   newest fetch taken so far. An older fetch is late and replaces nothing;
3. if some key changed, its payloads are written, then every asset of each
   affected dataset (published keys carried forward) as revision assets,
   then the revision rows; a micro-batch without change commits nothing;
4. the whole state is written anew. A micro-batch reads no other history, so its
   work depends on the number of keys and not on the number of runs.

A replayed batch rewrites only its own ``run_id`` partitions and starts from the
same earlier state, so stops and restarts do not change the result. The per-key
report (newest digest and version count) is computed from ``fetch_digests``,
where a late fetch takes its place by fetch time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import keys
from tidemark.operators import changes, fetch_log
from tidemark.operators import sql_fragments as _sql
from tidemark.plans import refresh, store

DIGEST_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("dataset_name", T.StringType()),
    T.StructField("bucket", T.StringType()), T.StructField("object_key", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("md5", T.StringType()),
    T.StructField("size", T.LongType()), T.StructField("run_id", T.LongType())])


STATE_SCHEMA = ("bucket string, object_key string, dataset_name string, md5 string, size long, object_run_id long, "
                "newest struct<fetched_at: timestamp, fetch_id: long>")
KEY = ["bucket", "object_key"]


def key_state(spark: SparkSession, root: str, before_run: int) -> DataFrame:
    """Each key's last published payload and newest fetch, as the last run before ``before_run`` left them."""
    return store.read_last(spark, root, "state", STATE_SCHEMA, before_run)


class RefreshBatch:
    """``foreachBatch`` handler committing one run per micro-batch into the store under ``root``."""

    def __init__(self, spark: SparkSession, root: str, data_sets: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.data_sets = data_sets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, root, run_id = self.spark, self.root, int(batch_id)
        rows = (keys.with_object_key(batch.filter(F.col("content").isNotNull()))
                .select("fetch_id", "dataset_name", "bucket", "object_key", "fetched_at",
                        F.md5("content").alias("md5"), F.length("content").cast("long").alias("size"))
                .dropDuplicates(["fetch_id"]).withColumn("run_id", F.lit(run_id).cast("long")))
        store.write(rows, root, "fetch_digests", run_id)
        digests = store.read(spark, root, "fetch_digests", DIGEST_SCHEMA).filter(F.col("run_id") == run_id)
        fetched = fetch_log.latest_by(digests, KEY, fetch_log.fetch_order()).select(
            *KEY, F.struct("dataset_name", "fetched_at", "fetch_id", "md5", "size").alias("f"))
        state = key_state(spark, root, run_id)
        joined = state.join(fetched, KEY, "full_outer")
        taken = F.struct("f.fetched_at", "f.fetch_id")
        differs = (F.col("f.md5") != F.col("md5")) | (F.col("f.size") != F.col("size"))
        changed = F.col("f").isNotNull() & (F.col("newest").isNull() | ((taken > F.col("newest")) & differs))
        published = {c: F.when(F.col("changed"), F.col(f"f.{c}")).otherwise(F.col(c)) for c in ("dataset_name", "md5", "size")}
        after = joined.withColumn("changed", changed).select(
            *KEY, *[value.alias(c) for c, value in published.items()],
            F.when(F.col("changed"), F.lit(run_id)).otherwise(F.col("object_run_id")).cast("long").alias("object_run_id"),
            F.greatest("newest", F.when(F.col("f").isNotNull(), taken)).alias("newest"))
        store.write(after, root, "state", run_id)
        after = key_state(spark, root, run_id + 1)
        changed = after.filter(F.col("object_run_id") == run_id).select(
            *KEY, "dataset_name", "newest.fetch_id", "newest.fetched_at", "md5", "size")
        if changed.isEmpty():
            return
        payloads = batch.select("fetch_id", "content").join(changed.select("fetch_id"), "fetch_id", "left_semi")
        objects = (payloads.dropDuplicates(["fetch_id"]).join(changed, "fetch_id")
                   .select(*KEY, "dataset_name", "fetch_id", "fetched_at", "md5", "size", "content"))
        store.write(objects, root, "objects", run_id)
        self._commit(after, changed, run_id)

    def _commit(self, state: DataFrame, changed: DataFrame, run_id: int) -> None:
        spark, root = self.spark, self.root
        # The run is dated by the newest fetch it publishes, so a replayed batch writes identical rows.
        datasets = changed.groupBy("dataset_name").agg(F.max("fetched_at").alias("_run_at"))
        assets = (state.join(datasets.select("dataset_name"), "dataset_name", "left_semi")
                  .withColumn("source_id", F.lit(None).cast("long")))
        batched = changes.batch_numbers(assets)
        rid = refresh.revision_id(F.col("dataset_name"), F.lit(run_id))
        revision_assets = batched.select(
            "dataset_name", rid.alias("revision_id"), "source_id", *KEY,
            F.concat(F.lit('"'), F.col("md5"), F.lit('"')).alias("etag"), "size", "job_num", "total_jobs", "object_run_id")
        store.write(revision_assets, root, "revision_assets", run_id)
        arns = (self.data_sets.select("dataset_name", "dataset_arn") if self.data_sets is not None
                else datasets.select("dataset_name").withColumn("dataset_arn", F.lit(None).cast("string")))
        revs = (datasets.join(arns, "dataset_name", "left")
                .select("dataset_name", rid.alias("revision_id"),
                        F.concat(F.col("dataset_arn"), F.lit("/revisions/"), rid).alias("revision_arn"),
                        F.concat(F.lit(refresh.COMMENT_PREFIX), F.date_format("_run_at", "yyyy-MM-dd")).alias("comment"),
                        F.lit(True).alias("finalized"), F.col("_run_at").alias("created_at")))
        store.write(revs, root, "revisions", run_id)


def key_versions(spark: SparkSession, root: str) -> DataFrame:
    """Per key: digest and id of its newest fetch, and how many times its content changed."""
    digests = store.read(spark, root, "fetch_digests", DIGEST_SCHEMA).dropDuplicates(["fetch_id"])
    w = Window.partitionBy("dataset_name", "object_key").orderBy(*fetch_log.fetch_order())
    prev_md5, prev_size = F.lag("md5").over(w), F.lag("size").over(w)
    marked = digests.withColumn("_changed", prev_md5.isNull() | (prev_md5 != F.col("md5")) | (prev_size != F.col("size")))
    last = F.max_by(F.struct("md5", "fetch_id"), F.struct(*fetch_log.fetch_order()))
    return (marked.groupBy("dataset_name", "object_key")
            .agg(last.alias("_last"), F.count_if("_changed").alias("n_versions"))
            .select("dataset_name", "object_key", F.col("_last.md5").alias("md5"),
                    F.col("_last.fetch_id").alias("last_fetch_id"), "n_versions"))


# Checking SQL (DuckDB): each key's newest digest and version count after the whole table.
INCREMENTAL_REFRESH_SQL = f"""
WITH {_sql.FETCHES_CTE},
ok AS (
    SELECT *, (lag(md5) OVER w IS NULL OR lag(md5) OVER w <> md5 OR lag(size) OVER w <> size) AS changed
    FROM fetches WHERE NOT failed WINDOW w AS (PARTITION BY dataset_name, object_key ORDER BY fetched_at, fetch_id))
SELECT dataset_name, object_key, last(md5 ORDER BY fetched_at, fetch_id) AS md5,
       last(fetch_id ORDER BY fetched_at, fetch_id) AS last_fetch_id, count(*) FILTER (WHERE changed)::BIGINT AS n_versions
FROM ok GROUP BY dataset_name, object_key"""
