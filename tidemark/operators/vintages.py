"""The history of every observation: which value it had from when to when.

Built once from the payloads, it answers what any series looked like at any time
without reading them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import fetch_log, payloads


def observation_vintages(snapshots: DataFrame) -> DataFrame:
    """One row per source, date and span of time in which valid fetches gave the same value.

    ``valid_to`` is the time of the first fetch that gave another value or no
    such date, and null while the value is current. A missing value is a value.
    Of fetches at the same instant the one with the greatest id counts. Only
    payloads that differ from the one before are parsed.
    """
    valid = payloads.validated_fetches(snapshots).filter("is_valid")
    counted = fetch_log.latest_by(valid, ["source_id", "fetched_at"], [F.col("fetch_id")])
    in_time = Window.partitionBy("source_id").orderBy("fetched_at")
    states = fetch_log.materialize(fetch_log.change_points(counted).filter("changed").select(
        "fetch_id", "source_id", F.col("fetched_at").alias("since"), F.lead("fetched_at").over(in_time).alias("until"),
        F.row_number().over(in_time).alias("state")))
    values = payloads.observations_of(snapshots, states)
    of_date = Window.partitionBy("source_id", "obs_date").orderBy("state")
    goes_on = ((F.lag("state").over(of_date) == F.col("state") - 1)
               & F.lag("value").over(of_date).eqNullSafe(F.col("value")))
    spans = values.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("span", F.sum("starts").over(of_date))
    return (spans.groupBy("source_id", "obs_date", "span")
            .agg(F.min_by("value", "state").alias("value"), F.min("since").alias("valid_from"),
                 F.max_by("until", "state").alias("valid_to"))
            .drop("span"))


def values_at(vintages: DataFrame, as_of) -> DataFrame:
    """The observations that were current at ``as_of``."""
    as_of = F.lit(as_of).cast("timestamp")
    return (vintages.filter((F.col("valid_from") <= as_of) & (F.col("valid_to").isNull() | (F.col("valid_to") > as_of)))
            .select("source_id", "obs_date", "value"))
