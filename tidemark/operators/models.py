"""Learned views of the fetch history: change forecasting and payload anomaly flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import calendar
from tidemark.operators import fetch_log, payloads

DEFAULT_CUTOFF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
# Beta-prior weight pulling sparse (frequency, weeks) cells toward the overall change rate.
PRIOR_WEIGHT = 5.0


def change_labels(asset_sources: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Successful fetches that have an earlier success, with ``changed`` and features known before them.

    Features: the source's stated frequency and the weeks from the source's
    last change point before the fetch to the fetch itself. Only earlier
    fetches enter a feature; the fetch's own content only sets its label.
    """
    points = fetch_log.change_points(fetch_log.fetches(snapshots))
    prior = Window.partitionBy("source_id").orderBy(F.unix_micros("fetched_at")).rangeBetween(Window.unboundedPreceding, -1)
    with_prior = points.withColumn("_last_change", F.max(F.when(F.col("changed"), F.col("fetched_at"))).over(prior))
    weeks = F.floor(calendar.days_between(F.col("_last_change"), F.col("fetched_at")) / 7.0)
    labelled = (with_prior.filter(F.col("prev_fetch_id").isNotNull())
                .withColumn("weeks", weeks.cast("int")))
    freq = asset_sources.select("source_id", F.coalesce(F.col("frequency"), F.lit("?")).alias("frequency"))
    return (labelled.join(freq, "source_id", "left")
            .withColumn("frequency", F.coalesce(F.col("frequency"), F.lit("?")))
            .select("fetch_id", "source_id", "fetched_at", "changed", "frequency", "weeks"))


def fit_change_model(train: DataFrame) -> DataFrame:
    """Smoothed change probability per frequency and whole weeks since the last change."""
    overall = train.agg(F.avg(F.col("changed").cast("double")).alias("_p0"))
    cells = train.groupBy("frequency", "weeks").agg(
        F.count("*").alias("_n"), F.count_if(F.col("changed")).alias("_k"))
    return (cells.crossJoin(overall)
            .select("frequency", "weeks",
                    ((F.col("_k") + F.lit(PRIOR_WEIGHT) * F.col("_p0")) / (F.col("_n") + F.lit(PRIOR_WEIGHT)))
                    .alias("p_cell")))


def next_change_forecast(asset_sources: DataFrame, snapshots: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Probability that each labelled fetch at or after ``cutoff`` brought new content.

    The model learns only from labels of fetches before the cutoff; a fetch's
    probability uses its source's frequency and earlier fetches alone.
    """
    cut = F.lit(cutoff).cast("timestamp")
    labels = change_labels(asset_sources, snapshots)
    train = labels.filter(F.col("fetched_at") < cut)
    model = fit_change_model(train)
    overall = train.agg(F.avg(F.col("changed").cast("double")).alias("_p0"))
    scored = (labels.filter(F.col("fetched_at") >= cut)
              .join(model, ["frequency", "weeks"], "left")
              .crossJoin(F.broadcast(overall)))
    p = F.coalesce(F.col("p_cell"), F.col("_p0"), F.lit(0.5))
    return scored.select("fetch_id", "source_id", p.cast("double").alias("p_change"))


# A payload whose size differs by more than this share from its source's typical size is flagged.
SIZE_JUMP_SHARE = 0.5


def payload_anomaly_model(snapshots: DataFrame) -> DataFrame:
    """Flag fetched bodies that do not look like their source's normal payloads.

    The normal shape of a source is the median size and line count of all its
    earlier well-formed payloads. A body is flagged, first reason first, when
    it is empty, holds an HTML page, is not a well-formed series, has fewer
    data lines than usual (truncation), or its size jumps away from the usual
    one. A source's first well-formed payload has nothing to differ from.
    """
    body = F.lower(F.make_valid_utf8(F.col("content").cast("string")))
    is_html = F.ltrim(body).startswith("<") | body.contains("<html")
    rows = payloads.validated_fetches(snapshots, is_html.alias("is_html"))
    history = (Window.partitionBy("source_id").orderBy(*fetch_log.fetch_order())
               .rowsBetween(Window.unboundedPreceding, -1))
    shaped = (rows.withColumn("expected_size", F.percentile(F.when(F.col("is_valid"), F.col("size")), 0.5).over(history))
              .withColumn("expected_rows", F.percentile(F.when(F.col("is_valid"), F.col("n_rows")), 0.5).over(history)))
    jump = F.abs(F.col("size") - F.col("expected_size")) > F.col("expected_size") * SIZE_JUMP_SHARE
    reason = (F.when(F.col("size") == 0, F.lit("empty"))
              .when(F.col("is_html"), F.lit("html_page"))
              .when(~F.col("is_valid"), F.concat(F.lit("malformed:"), F.col("reason")))
              .when(F.col("n_rows") < F.col("expected_rows") - 1, F.lit("truncated"))
              .when(jump, F.lit("size_jump")))
    return shaped.select("fetch_id", "source_id", "fetched_at", "size", "n_rows", "expected_size", "expected_rows",
                         reason.alias("anomaly"), reason.isNotNull().alias("is_anomaly"))
