"""Stored payload files read back as untouched bytes."""

from __future__ import annotations

import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import digests


def _list_empty_files(spark: SparkSession, root: str) -> list[str]:
    """Paths of zero-length files below ``root`` (file metadata only)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    it = fs.listFiles(path, True)
    while it.hasNext():
        status = it.next()
        name = status.getPath().getName()
        if status.getLen() == 0 and not name.startswith((".", "_")):
            found.append(status.getPath().toString())
    return found


def read_payload_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """``path, name, length, content`` of every file below ``root``, empty files included.

    Non-empty files are read by the ``binaryFile`` source on executors. That
    source skips zero-length files, so those are added from the file listing
    (names only; there are no bytes to read).
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root).select("path", F.col("length").cast("long"), "content")
    empty = _list_empty_files(spark, root)
    if glob:
        empty = [p for p in empty if fnmatch.fnmatch(p.rsplit("/", 1)[-1], glob)]
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("length", T.LongType()),
                           T.StructField("content", T.BinaryType())])
    if empty:
        files = files.unionByName(spark.createDataFrame([(p, 0, b"") for p in empty], schema))
    return files.withColumn("name", F.regexp_extract(F.col("path"), r"([^/]+)$", 1))


def scan_objects(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every payload file below ``root`` with its name, byte length and MD5."""
    files = read_payload_files(spark, root, glob)
    return files.select(F.col("name").alias("name"), "length",
                        digests.md5_hex(F.col("content")).alias("md5"))
