"""What subscribers got: the payloads behind published revisions, and the series in them.

A revision lists its assets by tag. Their bytes are those of any fetch of the
same bucket and key whose plain or multipart tag agrees, so every past revision
can be read again from the fetch log. Tags are matched without payloads; only
the payloads found are then parsed, each content once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import digests
from tidemark.operators import fetch_log, payloads, revisions as revs

KEY = ["bucket", "object_key"]


def revision_current_at(revisions: DataFrame, as_of) -> DataFrame:
    """Each dataset's newest finalized revision created by ``as_of``."""
    return revs.newest_finalized(revisions.filter(F.col("created_at") <= F.lit(as_of).cast("timestamp")))


def with_payload(assets: DataFrame, snapshots: DataFrame, part_size: int = digests.DEFAULT_PART_SIZE) -> DataFrame:
    """Add the ``payload_id`` of a fetch that holds the asset's bytes, and their ``md5`` and ``size``.

    All are null where no fetch has them. Fetches with equal bytes get one
    payload id, the least fetch id, also when they belong to several keys.
    """
    rows = fetch_log.fetches(snapshots, part_size, with_keys=True).filter(~F.col("failed"))
    rows = fetch_log.materialize(rows.select("fetch_id", *KEY, "md5", "size", "multipart_etag"))
    contents = rows.groupBy("md5", "size").agg(F.min("fetch_id").alias("payload_id"))
    by_tag = (rows.select(*KEY, "md5", "size", F.explode(F.array_distinct(F.array("md5", "multipart_etag"))).alias("tag"))
              .groupBy(*KEY, "tag").agg(F.min(F.struct("md5", "size")).alias("_c"))
              .select(*KEY, "tag", "_c.*").join(contents, ["md5", "size"]))
    return assets.withColumn("tag", digests.unquote(F.col("etag"))).join(by_tag, [*KEY, "tag"], "left").drop("tag")


def with_validity(assets: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add ``problem`` to assets with a payload id: ``missing`` bytes, the broken payload rule, or null."""
    needed = assets.filter("payload_id is not null").select(F.col("payload_id").alias("fetch_id")).distinct()
    checked = payloads.payload_validation(snapshots.join(needed, "fetch_id", "left_semi"))
    rows = assets.join(checked.select(F.col("fetch_id").alias("payload_id"), "reason"), "payload_id", "left")
    return rows.withColumn("problem", F.when(F.col("payload_id").isNull(), "missing").otherwise(F.col("reason"))).drop("reason")


def assets_as_of(revisions: DataFrame, revision_assets: DataFrame, snapshots: DataFrame, as_of,
                 part_size: int = digests.DEFAULT_PART_SIZE) -> DataFrame:
    """The assets published at ``as_of``, each with the payload that holds its bytes or the ``problem`` with them."""
    current = revision_current_at(revisions, as_of).select("revision_id", "dataset_name")
    assets = revision_assets.select("asset_id", "revision_id", *KEY, "etag").join(current, "revision_id")
    return with_validity(fetch_log.materialize(with_payload(assets, snapshots, part_size)), snapshots)


def series_of(assets: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Typed observations of the assets without a problem: ``asset_id, dataset_name, obs_date, value``."""
    good = assets.filter("problem is null").select(F.col("payload_id").alias("fetch_id"), "asset_id", "dataset_name")
    return payloads.observations_of(snapshots, good).select("asset_id", "dataset_name", "obs_date", "value")


def revision_release_notes(revisions: DataFrame, revision_assets: DataFrame, snapshots: DataFrame,
                           part_size: int = digests.DEFAULT_PART_SIZE) -> DataFrame:
    """Per revision and changed file: observations added, restated and removed since the previous revision.

    Files that a revision lists more than once, and files whose bytes are
    missing or invalid on either side, are left out. A pair of contents that
    several revisions have in common is compared once.
    """
    once = Window.partitionBy("revision_id", *KEY)
    listed = (revision_assets.join(revisions.filter("finalized").select("revision_id"), "revision_id", "left_semi")
              .withColumn("_n", F.count("*").over(once)).filter("_n = 1").select("revision_id", *KEY, "etag"))
    found = with_payload(listed, snapshots, part_size).filter("payload_id is not null")
    files = fetch_log.materialize(found.select("revision_id", *KEY, "payload_id"))
    pairs = revs.finalized_pairs(revisions).select("revision_id", "dataset_name", "prev_revision_id")
    before = files.select(F.col("revision_id").alias("prev_revision_id"), *KEY, F.col("payload_id").alias("old_id"))
    changed = (pairs.join(files.withColumnRenamed("payload_id", "new_id"), "revision_id")
               .join(before, ["prev_revision_id", *KEY]).filter("new_id != old_id"))
    changed = fetch_log.materialize(changed.select("revision_id", "dataset_name", *KEY, "new_id", "old_id"))
    return changed.join(content_changes(changed.select("new_id", "old_id").distinct(), snapshots), ["new_id", "old_id"]).select(
        "revision_id", "dataset_name", *KEY, "n_added", "n_restated", "n_removed", "last_date")


def content_changes(pairs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Differences between pairs of valid payloads (``new_id``, ``old_id``), counted by observation date.

    The two series of a pair meet as arrays in one row, so that a task holds a
    few bytes for each observation.
    """
    both = [F.struct(F.col(name).alias("payload_id"), F.lit(name == "new_id").alias("is_new")) for name in ("new_id", "old_id")]
    sides = pairs.select("new_id", "old_id", F.explode(F.array(*both)).alias("side")).select("new_id", "old_id", "side.*")
    checked = with_validity(sides.select("payload_id").distinct(), snapshots).filter("problem is null")
    valid = fetch_log.materialize(sides.join(checked.select("payload_id"), "payload_id"))
    bodies = snapshots.filter(F.col("content").isNotNull()).select(F.col("fetch_id").alias("payload_id"), "content")
    series = payloads.series_arrays(bodies.join(valid.select("payload_id").distinct(), "payload_id", "left_semi"))

    def side(is_new: bool):
        return F.any_value(F.when(F.col("is_new") == is_new, F.struct("dates", "values")), F.lit(True))

    # Brought together first: series are then not sorted where they are read, in tasks as large as the files' parts.
    # A fetch that landed twice gives equal rows, of which any one is taken.
    met = (valid.join(series, "payload_id").repartition("new_id", "old_id").groupBy("new_id", "old_id")
           .agg(side(True).alias("new"), side(False).alias("old")).filter("new is not null and old is not null"))

    def observed(name: str):
        return F.zip_with(f"{name}.dates", f"{name}.values", lambda day, value: F.concat_ws(" ", day.cast("string"), value.cast("string")))

    # The dates of a valid payload differ from each other, so the sizes of sets count observations.
    common = F.size(F.array_intersect("new.dates", "old.dates"))
    return met.select("new_id", "old_id", (F.size("new.dates") - common).cast("long").alias("n_added"),
                      (common - F.size(F.array_intersect(observed("new"), observed("old")))).cast("long").alias("n_restated"),
                      (F.size("old.dates") - common).cast("long").alias("n_removed"), F.array_max("new.dates").alias("last_date"))
