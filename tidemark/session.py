"""Session construction and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the operators rely on: UTC session time (dates are still computed
# without it), adaptive execution so that small join sides are broadcast only
# after their real size is measured, and skew-join splitting for hot keys.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "tidemark", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the operators expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must write (stores, stream checkpoints, staged fetches) put their
    output below this folder so that every executor sees it and it survives
    the loss of any one machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder, one per call."""
    return f"{shared_dir(spark)}/tidemark/{purpose}/{uuid.uuid4().hex}"
