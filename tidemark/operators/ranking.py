"""Skew-safe consecutive ranking within groups.

A window ``row_number() OVER (PARTITION BY g ORDER BY k)`` sorts each group
in a single task, so one huge group becomes one huge task. Here the keys are
range-partitioned on ``(g, k)`` instead, so a hot group is spread over many
tasks; each task numbers its rows locally, and a small per-(group, task)
table of counts supplies the offsets that turn local numbers into ranks.

The numbered keys are written once before anything reads them. A range
partitioning is sampled anew each time that it runs, so two reads of the plan
itself would disagree on the tasks and lose rows in the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.fetch_log import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def rank_within(df: DataFrame, group: list[str], order: list[Column], rank_col: str = "rank",
                size_col: str | None = None) -> DataFrame:
    """Add a 1-based rank of each row within its group by ``order`` (which must be unique).

    With ``size_col``, the number of rows of the group is added too, taken
    from the same per-task counts. Nulls in ``group`` and ``order`` are values
    like any other.
    """
    keys = [*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], *[c.alias(f"_o{i}") for i, c in enumerate(order)]]
    groups = [f"_g{i}" for i in range(len(group))]
    sort = [*groups, *[f"_o{i}" for i in range(len(order))]]
    numbered = materialize(df.select(*keys).repartitionByRange(*sort).sortWithinPartitions(*sort)
                           .withColumn("_mid", F.monotonically_increasing_id())
                           .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)))
    per_task = numbered.groupBy(*groups, "_part").agg(F.min("_mid").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select(
        *[F.col(g).alias(f"_t{g}") for g in groups], F.col("_part").alias("_task"), "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*groups)).alias("_size"))
    same_task = [F.col(g).eqNullSafe(F.col(f"_t{g}")) for g in groups] + [F.col("_part") == F.col("_task")]
    rank = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long")
    ranks = numbered.join(offsets, same_task).select(*sort, rank.alias("_rank"), "_size")
    same_row = reduce(lambda a, b: a & b, [value.eqNullSafe(F.col(name))
                                           for value, name in zip([F.col(g) for g in group] + order, sort)])
    added = [F.col("_rank").alias(rank_col)] + ([F.col("_size").alias(size_col)] if size_col else [])
    return df.join(ranks, same_row).select(*df.columns, *added)
