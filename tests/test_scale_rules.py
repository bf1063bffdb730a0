"""Behaviour that only large or unusually stored inputs bring out, on rows made up for the tests."""

import hashlib
import os

from pyspark.sql import functions as F

from tests.rows import snapshot, snapshots_df
from tidemark import jobs
from tidemark.functions import lines
from tidemark.operators import changes
from tidemark.plans import store
from tidemark.streaming import incremental, runner


def test_rank_keeps_every_row_when_partitions_are_coalesced(spark):
    n = 200_000
    assets = spark.range(n).select(F.lit("hot").alias("dataset_name"), F.format_string("k%08d", "id").alias("object_key"),
                                   F.col("id").alias("source_id"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 3)
                                   .alias("extra"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "256k")
    try:
        batches = changes.batch_numbers(assets).groupBy("job_num").agg(
            F.count("*").alias("n"), F.max(F.length("extra")).alias("wide"), F.min("rank").alias("lo")).collect()
    finally:
        spark.conf.set(size, before)
    assert sorted(b.job_num for b in batches) == list(range(1, n // 100 + 1))
    assert {b.n for b in batches} == {100} and {b.wide for b in batches} == {192}
    assert all(b.lo == 100 * (b.job_num - 1) + 1 for b in batches)


def test_streams_read_a_table_stored_as_a_folder(spark, workdir):
    rows = [snapshot(i, i % 3, b"%d" % (i // 4), days=i, dataset="d", asset=f"k{i % 3}") for i in range(12)]
    snapshots_df(spark, rows).repartition(3).write.parquet(f"{workdir}/folder/snapshots.parquet")
    snapshots_df(spark, rows).coalesce(1).write.parquet(f"{workdir}/parts")
    local = workdir.removeprefix("file:")
    part = next(f for f in os.listdir(f"{local}/parts") if f.endswith(".parquet"))
    os.makedirs(f"{local}/single")
    os.link(f"{local}/parts/{part}", f"{local}/single/snapshots.parquet")
    counts = [jobs.change_stream(spark, f"{workdir}/{kind}").count() for kind in ("folder", "single")]
    assert counts[0] == counts[1] > 0


def test_late_fetch_does_not_replace_an_unchanged_newer_one(spark, workdir):
    handler = incremental.RefreshBatch(spark, f"{workdir}/store")
    fetches = [snapshot(1, 1, b"A", days=1, asset="k"), snapshot(2, 1, b"A", days=15, asset="k"),
               snapshot(3, 1, b"B", days=8, asset="k")]
    for i, row in enumerate(fetches):
        snapshots_df(spark, [row]).write.parquet(f"{workdir}/landing/{i}")
        runner.run_foreach_batch(runner.read_stream(spark, f"{workdir}/landing/*", "snapshots"), handler,
                                 f"{workdir}/checkpoint")
    assert store.read(spark, f"{workdir}/store", "revisions").count() == 1
    assets = store.read(spark, f"{workdir}/store", "revision_assets").collect()
    assert [a.etag for a in assets] == [f'"{hashlib.md5(b"A").hexdigest()}"']


def test_patterns_reject_a_trailing_line_break(spark):
    row = spark.sql("select '2020-01-01\n' as date, '5\r' as number").select(
        F.col("date").rlike(lines.DATE_PATTERN).alias("date"), F.col("number").rlike(lines.NUMBER_PATTERN).alias("number"))
    assert tuple(row.first()) == (False, False)
