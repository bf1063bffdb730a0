"""Fetch-log analytics: failures, retries, lateness, freshness and change cadence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import calendar, lines
from tidemark.operators import fetch_log
from tidemark.operators import sql_fragments as _sql

HOUR_MICROS = 3_600_000_000


def snapshot_dedup(snapshots: DataFrame) -> DataFrame:
    """The fetch log with each fetch once, all columns unchanged."""
    return fetch_log.dedup_snapshots(snapshots).select(*fetch_log.FETCH_COLUMNS, "content")


def fetch_health(snapshots: DataFrame) -> DataFrame:
    """Per source: fetches, failures, retried successes, most attempts and the last error."""
    rows = fetch_log.fetches(snapshots)
    last_error = F.max_by(F.when(F.col("failed"), F.col("error")),
                          F.when(F.col("failed"), F.struct(*fetch_log.fetch_order())))
    out = rows.groupBy("source_id").agg(
        F.count("*").alias("n_fetches"),
        F.count_if(F.col("failed")).alias("n_failed"),
        F.count_if(~F.col("failed") & (F.col("attempts") > 1)).alias("n_retried"),
        F.max("attempts").alias("max_attempts"),
        last_error.alias("last_error"))
    return out.select("source_id", "n_fetches", "n_failed", "n_retried", "max_attempts",
                      (F.col("n_failed") / F.col("n_fetches")).alias("failure_rate"), "last_error")


def fetch_error_breakdown(snapshots: DataFrame) -> DataFrame:
    """Failed fetches by week, status code and error text, with the number of sources hit."""
    rows = fetch_log.fetches(snapshots).filter(F.col("error").isNotNull())
    return (rows.groupBy(calendar.week_monday(F.col("fetched_at")).alias("week"), "http_status", "error")
            .agg(F.count("*").alias("n_fetches"), F.count_distinct("source_id").alias("n_sources")))


def failure_streaks(snapshots: DataFrame) -> DataFrame:
    """Maximal runs of consecutive failed fetches per source, with their span and recovery time."""
    rows = fetch_log.fetches(snapshots).select("fetch_id", "source_id", "fetched_at", "failed")
    w = Window.partitionBy("source_id").orderBy(*fetch_log.fetch_order())
    marked = (rows.withColumn("_run", F.sum(F.when(~F.col("failed"), 1).otherwise(0)).over(w))
              .withColumn("_next_at", F.lead("fetched_at").over(w)))
    order = F.struct(*fetch_log.fetch_order())
    return (marked.filter(F.col("failed")).groupBy("source_id", "_run")
            .agg(F.min_by("fetch_id", order).alias("first_fetch_id"),
                 F.min("fetched_at").alias("started_at"),
                 F.max("fetched_at").alias("ended_at"),
                 F.count("*").alias("n_failed"),
                 F.max_by("_next_at", order).alias("recovered_at"))
            .drop("_run"))


def late_snapshots(snapshots: DataFrame, max_delay_hours: float = 1.0) -> DataFrame:
    """Fetches that landed more than ``max_delay_hours`` after they ended, and whether a newer one landed first."""
    rows = fetch_log.fetches(snapshots).select("fetch_id", "source_id", "fetched_at", "landed_at")
    micros = F.unix_micros(F.col("fetched_at"))
    later = (Window.partitionBy("source_id").orderBy(micros)
             .rangeBetween(1, Window.unboundedFollowing))
    delay = F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("fetched_at"))
    return (rows.withColumn("_min_later_landing", F.min("landed_at").over(later))
            .filter(delay > F.lit(int(max_delay_hours * HOUR_MICROS)))
            .select("fetch_id", "source_id", "fetched_at", "landed_at",
                    F.floor(delay / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
                    F.coalesce(F.col("_min_later_landing") < F.col("landed_at"), F.lit(False)).alias("superseded")))


def latest_good_snapshot(snapshots: DataFrame, as_of) -> DataFrame:
    """Per source, the newest successful payload known at ``as_of`` (fetched and landed by then)."""
    as_of = F.lit(as_of).cast("timestamp")
    known = snapshots.filter((F.col("fetched_at") <= as_of) & (F.col("landed_at") <= as_of))
    rows = fetch_log.fetches(known).filter(~F.col("failed"))
    return fetch_log.latest_fetch_per_source(rows).select("source_id", "fetch_id", "fetched_at", "md5", "size")


def freshness_by_source(snapshots: DataFrame, as_of) -> DataFrame:
    """Per fetched source: last fetch, last success and last real change up to ``as_of``."""
    as_of_col = F.lit(as_of).cast("timestamp")
    rows = fetch_log.fetches(snapshots.filter(F.col("fetched_at") <= as_of_col))
    fetched = rows.groupBy("source_id").agg(
        F.max("fetched_at").alias("last_fetch_at"),
        F.max(F.when(~F.col("failed"), F.col("fetched_at"))).alias("last_success_at"))
    changed = (fetch_log.change_points(rows).filter(F.col("changed"))
               .groupBy("source_id").agg(F.max("fetched_at").alias("last_change_at")))
    return fetched.join(changed, "source_id", "left")


def source_freshness(asset_sources: DataFrame, snapshots: DataFrame, as_of) -> DataFrame:
    """Per source row, as of a time: last fetch, last success, last change and days since it."""
    fresh = freshness_by_source(snapshots, as_of)
    return (asset_sources.select("source_id").join(fresh, "source_id", "left")
            .select("source_id", "last_fetch_at", "last_success_at", "last_change_at",
                    calendar.days_between(F.col("last_change_at"), F.lit(as_of).cast("timestamp"))
                    .alias("days_since_change")))


def stale_sources(asset_sources: DataFrame, snapshots: DataFrame, as_of, stale_days: int = 90) -> DataFrame:
    """Sources still fetched successfully whose content has not changed for ``stale_days`` days."""
    as_of_col = F.lit(as_of).cast("timestamp")
    rows = fetch_log.fetches(snapshots.filter(F.col("fetched_at") <= as_of_col)).filter(~F.col("failed"))
    recent = (rows.filter(F.col("fetched_at") > as_of_col - F.expr("INTERVAL 14 DAYS"))
              .select("source_id").distinct())
    last_change = (fetch_log.change_points(rows).filter(F.col("changed"))
                   .groupBy("source_id").agg(F.max("fetched_at").alias("last_change_at")))
    stale = (last_change.join(recent, "source_id", "left_semi")
             .filter(F.col("last_change_at") <= as_of_col - F.make_interval(days=F.lit(stale_days))))
    unchanged = (rows.join(stale, "source_id")
                 .filter(F.col("fetched_at") > F.col("last_change_at"))
                 .groupBy("source_id").agg(F.count_distinct("fetch_id").alias("_n")))
    freq = asset_sources.select("source_id", "frequency")
    return (stale.join(unchanged, "source_id", "left").join(freq, "source_id", "left")
            .select("source_id", "frequency", "last_change_at",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_unchanged")))


def change_cadence(snapshots: DataFrame) -> DataFrame:
    """Per source: real content changes and the median, shortest and longest interval between them."""
    points = fetch_log.change_points(fetch_log.fetches(snapshots))
    changes = points.filter(F.col("changed")).select("source_id", "fetch_id", "fetched_at")
    w = Window.partitionBy("source_id").orderBy(*fetch_log.fetch_order())
    gaps = changes.withColumn("_gap", calendar.days_between(F.lag("fetched_at").over(w), F.col("fetched_at")))
    per_source = gaps.groupBy("source_id").agg(
        F.count("*").alias("n_changes"),
        F.median("_gap").alias("median_days"),
        F.min("_gap").alias("min_days"),
        F.max("_gap").alias("max_days"))
    ok_sources = points.select("source_id").distinct()
    return ok_sources.join(per_source, "source_id", "left").select(
        "source_id", F.coalesce(F.col("n_changes"), F.lit(0)).cast("long").alias("n_changes"),
        F.col("median_days").cast("double"), "min_days", "max_days")


def missed_fetch_weeks(snapshots: DataFrame) -> DataFrame:
    """Weeks strictly between a source's first and last fetch week in which it was not fetched."""
    weeks = (fetch_log.fetches(snapshots)
             .select("source_id", calendar.week_monday(F.col("fetched_at")).alias("week")).distinct())
    w = Window.partitionBy("source_id").orderBy("week")
    gaps = (weeks.withColumn("_next", F.lead("week").over(w))
            .filter(F.datediff(F.col("_next"), F.col("week")) > 7))
    missing = F.sequence(F.date_add(F.col("week"), 7), F.date_sub(F.col("_next"), 7), F.expr("INTERVAL 7 DAYS"))
    return gaps.select("source_id", F.explode(missing).alias("week"))


def weekly_ingest_volume(snapshots: DataFrame) -> DataFrame:
    """Per week and dataset: fetches, failures, bytes received and real content changes."""
    rows = fetch_log.fetches(snapshots)
    points = fetch_log.change_points(rows).select("fetch_id", "changed")
    joined = rows.join(points, "fetch_id", "left")
    return (joined.groupBy(calendar.week_monday(F.col("fetched_at")).alias("week"), "dataset_name")
            .agg(F.count("*").alias("n_fetches"),
                 F.count_if(F.col("failed")).alias("n_failed"),
                 F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("bytes"),
                 F.count_if(F.coalesce(F.col("changed"), F.lit(False))).alias("n_changed")))


def cosmetic_changes(snapshots: DataFrame) -> DataFrame:
    """Byte-level changes between consecutive payloads that vanish once line endings, BOM and final newline are ignored.

    Each payload's normalized digest is computed where it is read; only
    digests are compared across fetches.
    """
    norm = lines.normalized_content(F.col("content"))
    digests = (snapshots.filter(F.col("content").isNotNull())
               .select("fetch_id", F.md5(norm).alias("_norm_md5"), F.length(norm).alias("_norm_size"))
               .dropDuplicates(["fetch_id"]))
    points = fetch_log.change_points(fetch_log.fetches(snapshots)).filter(
        F.col("changed") & F.col("prev_fetch_id").isNotNull())
    cur = points.select("fetch_id", "source_id", "prev_fetch_id").join(digests, "fetch_id")
    prev = digests.select(F.col("fetch_id").alias("prev_fetch_id"), F.col("_norm_md5").alias("_prev_md5"),
                          F.col("_norm_size").alias("_prev_size"))
    return (cur.join(prev, "prev_fetch_id")
            .select("fetch_id", "source_id", "prev_fetch_id",
                    ((F.col("_norm_md5") == F.col("_prev_md5")) & (F.col("_norm_size") == F.col("_prev_size")))
                    .alias("cosmetic")))


def duplicate_payloads(snapshots: DataFrame) -> DataFrame:
    """Byte-identical payloads fetched for two or more sources."""
    rows = fetch_log.fetches(snapshots).filter(~F.col("failed"))
    return (rows.groupBy("md5", "size")
            .agg(F.count_distinct("source_id").alias("n_sources"),
                 F.count("*").alias("n_fetches"),
                 F.sort_array(F.collect_set("source_id")).alias("source_ids"))
            .filter(F.col("n_sources") >= 2)
            .select("md5", "size", "n_sources", "n_fetches", "source_ids"))


# Checking SQL (DuckDB, over views named like the tables) stating what each query returns.
SNAPSHOT_DEDUP_SQL = """
SELECT DISTINCT ON (fetch_id) fetch_id, source_id, dataset_name, asset_name, bucket, url, fetched_at, landed_at,
       attempts, http_status, error, content
FROM snapshots ORDER BY fetch_id"""

FETCH_HEALTH_SQL = f"""
WITH {_sql.FETCHES_CTE}
SELECT source_id, count(*)::BIGINT AS n_fetches, count(*) FILTER (WHERE failed)::BIGINT AS n_failed,
       count(*) FILTER (WHERE NOT failed AND attempts > 1)::BIGINT AS n_retried, max(attempts) AS max_attempts,
       (count(*) FILTER (WHERE failed)) / count(*) AS failure_rate,
       last(error ORDER BY fetched_at, fetch_id) FILTER (WHERE failed) AS last_error
FROM fetches GROUP BY source_id"""

FETCH_ERROR_BREAKDOWN_SQL = f"""
WITH {_sql.FETCHES_CTE}
SELECT {_sql.week('fetched_at')} AS week, http_status, error, count(*)::BIGINT AS n_fetches,
       count(DISTINCT source_id)::BIGINT AS n_sources
FROM fetches WHERE error IS NOT NULL GROUP BY ALL"""

FAILURE_STREAKS_SQL = f"""
WITH {_sql.FETCHES_CTE},
m AS (
    SELECT fetch_id, source_id, fetched_at, failed,
           sum(CASE WHEN failed THEN 0 ELSE 1 END) OVER w AS grp, lead(fetched_at) OVER w AS next_at
    FROM fetches WINDOW w AS (PARTITION BY source_id ORDER BY fetched_at, fetch_id))
SELECT source_id, first(fetch_id ORDER BY fetched_at, fetch_id) AS first_fetch_id, min(fetched_at) AS started_at,
       max(fetched_at) AS ended_at, count(*)::BIGINT AS n_failed,
       last(next_at ORDER BY fetched_at, fetch_id) AS recovered_at
FROM m WHERE failed GROUP BY source_id, grp"""

LATE_SNAPSHOTS_SQL = f"""
WITH {_sql.FETCHES_CTE}
SELECT f.fetch_id, f.source_id, f.fetched_at, f.landed_at,
       floor((epoch_us(f.landed_at) - epoch_us(f.fetched_at)) / 1000000)::BIGINT AS delay_seconds,
       EXISTS (SELECT 1 FROM fetches g WHERE g.source_id = f.source_id AND g.fetched_at > f.fetched_at
                                        AND g.landed_at < f.landed_at) AS superseded
FROM fetches f WHERE epoch_us(f.landed_at) - epoch_us(f.fetched_at) > 3600000000"""


def latest_good_snapshot_sql(as_of_literal: str) -> str:
    return f"""
WITH {_sql.FETCHES_CTE}
SELECT source_id, fetch_id, fetched_at, md5, size FROM fetches
WHERE NOT failed AND fetched_at <= TIMESTAMPTZ '{as_of_literal}' AND landed_at <= TIMESTAMPTZ '{as_of_literal}'
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY fetched_at DESC, fetch_id DESC) = 1"""


def source_freshness_sql(as_of_literal: str) -> str:
    known = f"(SELECT * FROM snapshots WHERE fetched_at <= TIMESTAMPTZ '{as_of_literal}')"
    return f"""
WITH {_sql.change_points_cte(known)},
agg AS (SELECT source_id, max(fetched_at) AS last_fetch_at, max(fetched_at) FILTER (WHERE NOT failed) AS last_success_at
        FROM fetches GROUP BY source_id),
chg AS (SELECT source_id, max(fetched_at) AS last_change_at FROM points WHERE changed GROUP BY source_id)
SELECT a.source_id, g.last_fetch_at, g.last_success_at, c.last_change_at,
       (epoch_us(TIMESTAMPTZ '{as_of_literal}') - epoch_us(c.last_change_at)) / 86400000000.0 AS days_since_change
FROM asset_sources a LEFT JOIN agg g USING (source_id) LEFT JOIN chg c USING (source_id)"""


def stale_sources_sql(as_of_literal: str, stale_days: int) -> str:
    known = f"(SELECT * FROM snapshots WHERE fetched_at <= TIMESTAMPTZ '{as_of_literal}')"
    return f"""
WITH {_sql.change_points_cte(known)},
chg AS (SELECT source_id, max(fetched_at) AS last_change_at FROM points WHERE changed GROUP BY source_id),
recent AS (SELECT DISTINCT source_id FROM fetches
           WHERE NOT failed AND fetched_at > TIMESTAMPTZ '{as_of_literal}' - INTERVAL 14 DAY)
SELECT c.source_id, a.frequency, c.last_change_at,
       (SELECT count(DISTINCT fetch_id) FROM fetches f
        WHERE f.source_id = c.source_id AND NOT f.failed AND f.fetched_at > c.last_change_at)::BIGINT AS n_unchanged
FROM chg c LEFT JOIN asset_sources a USING (source_id)
WHERE c.source_id IN (SELECT source_id FROM recent)
  AND c.last_change_at <= TIMESTAMPTZ '{as_of_literal}' - INTERVAL {stale_days} DAY"""


CHANGE_CADENCE_SQL = f"""
WITH {_sql.CHANGE_POINTS_CTE},
ch AS (SELECT source_id, (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER
                          (PARTITION BY source_id ORDER BY fetched_at, fetch_id))) / 86400000000.0 AS gap
       FROM points WHERE changed),
agg AS (SELECT source_id, count(*) AS n, median(gap) AS median_days, min(gap) AS min_days, max(gap) AS max_days
        FROM ch GROUP BY source_id)
SELECT s.source_id, coalesce(a.n, 0)::BIGINT AS n_changes, a.median_days, a.min_days, a.max_days
FROM (SELECT DISTINCT source_id FROM points) s LEFT JOIN agg a USING (source_id)"""

MISSED_FETCH_WEEKS_SQL = f"""
WITH {_sql.FETCHES_CTE},
w AS (SELECT DISTINCT source_id, {_sql.week('fetched_at')} AS wk FROM fetches),
r AS (SELECT source_id, min(wk) AS lo, max(wk) AS hi FROM w GROUP BY source_id),
g AS (SELECT source_id, lo, hi, unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 7 DAY))::DATE AS wk FROM r)
SELECT g.source_id, g.wk AS week FROM g
WHERE g.wk > g.lo AND g.wk < g.hi AND NOT EXISTS (SELECT 1 FROM w WHERE w.source_id = g.source_id AND w.wk = g.wk)"""

WEEKLY_INGEST_VOLUME_SQL = f"""
WITH {_sql.CHANGE_POINTS_CTE}
SELECT {_sql.week('f.fetched_at')} AS week, f.dataset_name, count(*)::BIGINT AS n_fetches,
       count(*) FILTER (WHERE f.failed)::BIGINT AS n_failed, coalesce(sum(f.size), 0)::BIGINT AS bytes,
       count(*) FILTER (WHERE p.changed)::BIGINT AS n_changed
FROM fetches f LEFT JOIN points p USING (fetch_id) GROUP BY ALL"""

DUPLICATE_PAYLOADS_SQL = f"""
WITH {_sql.FETCHES_CTE}
SELECT md5, size, count(DISTINCT source_id)::BIGINT AS n_sources, count(*)::BIGINT AS n_fetches,
       list_sort(list(DISTINCT source_id)) AS source_ids
FROM fetches WHERE NOT failed GROUP BY md5, size HAVING count(DISTINCT source_id) >= 2"""
