"""Published date/value CSV files read as one typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import payloads
from tidemark.sources.objects import read_payload_files


def read_series_csv(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """One row per non-empty line after each file's header, typed, malformed lines kept.

    ``series_id`` is the file name without ``.csv``. Each file is parsed as a
    whole where it is read, so the header is always its true first line.
    """
    files = read_payload_files(spark, root, glob).select(
        F.regexp_replace(F.col("name"), r"\.csv$", "").alias("series_id"), "content")
    lines = payloads.payload_line_rows(files, drop_bom=False)
    return payloads.observation_rows(lines).select("series_id", "obs_date", "value", "corrupt_record")
