"""Layout of a published store: Parquet tables partitioned by ``run_id``.

``objects``          changed payloads, byte for byte, with their digest
``revision_assets``  the full asset list of each revision, in import batches
``revisions``        one row per committed revision, written last
``change_sets``      outbox of requests adding revisions to products
``outcomes``         one row per dataset and run
``plans``            the run's classified fetches, written first to fix its input

Every write replaces the whole partition of its own run, also when it has no
rows, so rerunning a run leaves nothing of an interrupted attempt. Readers start
from ``revisions``: assets of a run whose revision rows are missing stay
invisible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import fetch_log

_S, _L, _I, _B, _TS, _BIN = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType(), T.BinaryType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    "objects": _schema(("bucket", _S), ("object_key", _S), ("dataset_name", _S), ("fetch_id", _L),
                       ("fetched_at", _TS), ("md5", _S), ("size", _L), ("content", _BIN), ("run_id", _L)),
    "revision_assets": _schema(("dataset_name", _S), ("revision_id", _S), ("source_id", _L), ("bucket", _S),
                               ("object_key", _S), ("etag", _S), ("size", _L), ("job_num", _I), ("total_jobs", _I),
                               ("object_run_id", _L), ("run_id", _L)),
    "revisions": _schema(("dataset_name", _S), ("revision_id", _S), ("revision_arn", _S), ("comment", _S),
                         ("finalized", _B), ("created_at", _TS), ("run_id", _L)),
    "change_sets": _schema(("revision_id", _S), ("change_type", _S), ("entity_identifier", _S),
                           ("entity_type", _S), ("details", _S), ("run_id", _L)),
    "outcomes": _schema(("dataset_name", _S), ("outcome", _S), ("status_code", _I), ("run_id", _L)),
}


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Sorted values of a table's partition folders ``<column>=<value>``, from file names alone."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/{column}=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(f.getPath().getName().split("=", 1)[1] for f in found or [])


def read(spark: SparkSession, root: str, name: str, schema: T.StructType | str | None = None) -> DataFrame:
    """A store table, or an empty one with its schema before the first write."""
    path = f"{root}/{name}"
    if schema is None:
        schema = SCHEMAS[name]
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_last(spark: SparkSession, root: str, name: str, schema: str, before_run: int) -> DataFrame:
    """What the last run before ``before_run`` wrote into a table; files of other runs are not even listed."""
    runs = [int(r) for r in partition_values(spark, f"{root}/{name}", "run_id")]
    last = max((r for r in runs if r < before_run), default=None)
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{name}/run_id={last}")


def write(df: DataFrame, root: str, name: str, run_id: int) -> None:
    """Write the rows of one run into the store table, in place of whatever the run wrote there before."""
    df.drop("run_id").write.mode("overwrite").parquet(f"{root}/{name}/run_id={run_id}")


def visible_revisions(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "revisions")


def visible_revision_assets(spark: SparkSession, root: str) -> DataFrame:
    """Revision assets whose revision row has been written."""
    return read(spark, root, "revision_assets").join(
        visible_revisions(spark, root).select("revision_id"), "revision_id", "left_semi")


def unfinished_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs that wrote payloads or revision assets but no revision row."""
    started = (read(spark, root, "revision_assets").select("run_id")
               .union(read(spark, root, "objects").select("run_id")).distinct())
    return started.join(read(spark, root, "revisions").select("run_id").distinct(), "run_id", "left_anti")


def committed_objects(spark: SparkSession, root: str, before_run: int) -> DataFrame:
    """Newest committed payload digest per key from runs before ``before_run``.

    A written payload counts as published only when its dataset's revision
    of the same run is visible; payloads of a run that failed to commit are
    compared again by the next run instead of being taken as published.
    """
    objects = read(spark, root, "objects").filter(F.col("run_id") < before_run).select(
        "bucket", "object_key", "dataset_name", "md5", "size", "run_id")
    revised = read(spark, root, "revisions").filter(F.col("run_id") < before_run).select("dataset_name", "run_id")
    committed = objects.join(revised, ["dataset_name", "run_id"], "left_semi")
    return fetch_log.latest_by(committed, ["bucket", "object_key"], [F.col("run_id")])
