"""Drift between what sources serve and what is published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import fetch_log, payloads, revisions
from tidemark.operators import sql_fragments as _sql


def publish_backlog(data_sets: DataFrame, snapshots: DataFrame, revs: DataFrame) -> DataFrame:
    """Per dataset: its last real content change, its newest finalized revision, and whether it lags.

    A source's change points are its successful fetches whose bytes differ
    from its previous success (the first success counts). A dataset is
    ``behind`` when some change point is later than the creation of its newest
    finalized revision, or it has change points and no finalized revision.
    ``n_sources_behind`` counts the sources with such a change point.
    """
    points = fetch_log.change_points(fetch_log.fetches(snapshots)).filter(F.col("changed"))
    published = revisions.newest_finalized(revs).select(
        "dataset_name", F.col("revision_id").alias("published_revision_id"),
        F.col("created_at").alias("published_at"))
    joined = points.select("dataset_name", "source_id", "fetched_at").join(published, "dataset_name", "left")
    late = F.col("published_at").isNull() | (F.col("fetched_at") > F.col("published_at"))
    per_ds = joined.groupBy("dataset_name").agg(
        F.max("fetched_at").alias("last_change_at"),
        F.count_distinct(F.when(late, F.col("source_id"))).alias("n_sources_behind"))
    out = data_sets.select("dataset_name").join(per_ds, "dataset_name", "left").join(published, "dataset_name", "left")
    n = F.coalesce(F.col("n_sources_behind"), F.lit(0)).cast("long")
    return out.select("dataset_name", "last_change_at", "published_revision_id", "published_at",
                      n.alias("n_sources_behind"), (n > 0).alias("behind"))


def header_changes(snapshots: DataFrame) -> DataFrame:
    """Consecutive valid payloads of a source whose header line differs.

    The header is the first line after one byte order mark, without its line
    ending; a change between two well-formed payloads means the series code
    or the date column was renamed. Error pages and other malformed bodies
    are left to payload validation.
    """
    checked = payloads.with_validation(snapshots.filter(F.col("content").isNotNull()),
                                       keep_header=True)
    # Deduplicate before filtering on the rule result, so the filter is not pushed below the
    # validation and the rules are evaluated once per payload.
    heads = (checked.select("fetch_id", "source_id", "fetched_at", "header", "reason")
             .dropDuplicates(["fetch_id"]).filter(F.col("reason").isNull()).drop("reason"))
    w = Window.partitionBy("source_id").orderBy(*fetch_log.fetch_order())
    marked = (heads.withColumn("prev_fetch_id", F.lag("fetch_id").over(w))
              .withColumn("old_header", F.lag("header").over(w)))
    return (marked.filter(F.col("prev_fetch_id").isNotNull() & (F.col("old_header") != F.col("header")))
            .select("fetch_id", "source_id", "prev_fetch_id", "old_header", F.col("header").alias("new_header")))


# Checking SQL (DuckDB, over views named like the tables) stating what the backlog query returns.
PUBLISH_BACKLOG_SQL = f"""
WITH {_sql.CHANGE_POINTS_CTE},
published AS (
    SELECT dataset_name, revision_id AS published_revision_id, created_at AS published_at FROM revisions WHERE finalized
    QUALIFY row_number() OVER (PARTITION BY dataset_name ORDER BY created_at DESC, revision_id DESC) = 1),
per_ds AS (
    SELECT p.dataset_name, max(p.fetched_at) AS last_change_at,
           count(DISTINCT CASE WHEN pub.published_at IS NULL OR p.fetched_at > pub.published_at THEN p.source_id END)
           AS n_behind
    FROM points p LEFT JOIN published pub USING (dataset_name) WHERE p.changed GROUP BY p.dataset_name)
SELECT d.dataset_name, x.last_change_at, pub.published_revision_id, pub.published_at,
       coalesce(x.n_behind, 0)::BIGINT AS n_sources_behind, coalesce(x.n_behind, 0) > 0 AS behind
FROM data_sets d LEFT JOIN per_ds x USING (dataset_name) LEFT JOIN published pub USING (dataset_name)"""

HEADER_CHANGES_SQL = f"""
WITH {payloads.VALIDATION_CTE},
heads AS (
    SELECT fetch_id, source_id, lines[1] AS header,
           lag(fetch_id) OVER w AS prev_fetch_id, lag(lines[1]) OVER w AS old_header
    FROM validation WHERE reason IS NULL WINDOW w AS (PARTITION BY source_id ORDER BY fetched_at, fetch_id))
SELECT fetch_id, source_id, prev_fetch_id, old_header, header AS new_header FROM heads
WHERE prev_fetch_id IS NOT NULL AND old_header <> header"""
