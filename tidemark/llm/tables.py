"""Reading the corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import fresh_dir

# Bits of the filter that ``flag_listed`` sends to all tasks: 8 MB at most.
FILTER_BITS = 1 << 26


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table that later steps read more than once to the shared folder, and read it from there.

    It cuts the lineage like a checkpoint, survives lost executors, and lets
    the planner see the real size.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def flag_listed(rows: DataFrame, key: Column, listed: DataFrame, name: str) -> DataFrame:
    """Add the boolean ``name``: false only if ``key`` is surely not in the one column of ``listed``.

    Rows with a flag of false need not be moved to be joined to the listed keys.
    Tasks look keys up in a bitmap of their hashes, whose size is bounded. The
    more keys are listed, the more others are flagged with them.
    """
    def slot(of: Column) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(FILTER_BITS)) + 1

    slots = listed.select(slot(F.col(listed.columns[0])).alias("slot"))
    bitmaps = settle(slots.groupBy(F.bitmap_bucket_number("slot").alias("_bucket"))
                     .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits")), "filter")
    at = F.bitmap_bit_position(slot(key))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) != 0, F.lit(False))
    return (rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(slot(key)) == F.col("_bucket"), "left")
            .select(*rows.columns, is_set.alias(name)))
