"""Payload validation and typed date/value observations of fetched series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import calendar, lines
from tidemark.operators import fetch_log


def validated_fetches(snapshots: DataFrame, *extra: Column) -> DataFrame:
    """Successful fetches with digests, ``is_valid``, ``reason`` and ``n_rows``; one row per fetch.

    ``extra`` columns are computed from the payload in the same pass.
    """
    ok = with_validation(snapshots.filter(F.col("content").isNotNull()))
    rows = ok.select(*fetch_log.FETCH_COLUMNS, F.lit(False).alias("failed"), F.md5("content").alias("md5"),
                     F.length("content").cast("long").alias("size"), "reason", "n_rows", *extra)
    return rows.withColumn("is_valid", F.col("reason").isNull()).dropDuplicates(["fetch_id"])


def with_validation(payloads: DataFrame, keep_header: bool = False) -> DataFrame:
    """Add ``reason`` and ``n_rows`` (and optionally ``header``) to rows holding a ``content`` column.

    The payload's lines are computed once into a column and the rules then
    read that column. ``header`` is the first line, null for an empty payload.
    """
    staged = payloads.withColumn("_lines", lines.payload_text_lines(F.col("content")))
    reason, n_rows = lines.validation_reason(F.col("content"), F.col("_lines"))
    out = staged.withColumn("reason", reason).withColumn("n_rows", n_rows)
    if keep_header:
        out = out.withColumn("header", F.try_element_at(F.col("_lines"), F.lit(1)))
    return out.drop("_lines")


def payload_validation(snapshots: DataFrame) -> DataFrame:
    """Whether each fetched body is a well-formed date/value series, with the first failed rule."""
    return validated_fetches(snapshots).select("fetch_id", "is_valid", "reason", "n_rows")


def quarantine(snapshots: DataFrame, validation: DataFrame | None = None) -> DataFrame:
    """Invalid payloads with their reason, content untouched, to be written aside.

    Given an already computed ``validation`` (fetch_id, is_valid, reason),
    payloads are not parsed again: the invalid fetch ids select their rows.
    """
    if validation is None:
        validation = payload_validation(snapshots)
    invalid = validation.filter(~F.col("is_valid")).select("fetch_id", "reason")
    rows = snapshots.select("fetch_id", "source_id", "dataset_name", "fetched_at", "content").join(invalid, "fetch_id")
    return rows.dropDuplicates(["fetch_id"]).select(
        "fetch_id", "source_id", "dataset_name", "fetched_at", "reason", "content")


def payload_line_rows(payloads: DataFrame, drop_bom: bool = True) -> DataFrame:
    """One row per line of each payload with ``line_no`` (header is 0); content is dropped."""
    body = lines.strip_bom(F.col("content")) if drop_bom else F.col("content")
    keep = [c for c in payloads.columns if c != "content"]
    return payloads.select(*keep, F.posexplode(lines.split_lines(lines.decode_utf8(body))).alias("line_no", "line"))


def observation_rows(line_rows: DataFrame) -> DataFrame:
    """Typed ``obs_date, value, corrupt_record`` of every non-empty line after the header."""
    data = line_rows.filter((F.col("line_no") > 0) & (F.col("line") != ""))
    parsed = lines.parse_line(F.col("line"))
    keep = [c for c in line_rows.columns if c != "line"]
    return data.select(*keep, *[col.alias(name) for name, col in parsed.items()]).withColumn(
        "line_no", F.col("line_no").cast("int"))


def snapshot_observations(snapshots: DataFrame) -> DataFrame:
    """Every fetched payload parsed into typed observations, malformed lines kept visible."""
    payloads = snapshots.filter(F.col("content").isNotNull()).select("fetch_id", "content")
    return observation_rows(payload_line_rows(payloads)).dropDuplicates(["fetch_id", "line_no"]).select(
        "fetch_id", "line_no", "obs_date", "value", "corrupt_record")


def observations_of(snapshots: DataFrame, chosen: DataFrame) -> DataFrame:
    """Observations of the fetches listed in ``chosen`` (a ``fetch_id`` column plus any others).

    Only the chosen payloads are read into the line parser. A fetch that
    landed twice is parsed twice and its parsed rows are kept once; parsed
    rows are small, while deduplicating payload rows would sort the bytes.
    """
    bodies = snapshots.filter(F.col("content").isNotNull()).select("fetch_id", "content")
    picked = bodies.join(chosen.select("fetch_id").distinct(), "fetch_id", "left_semi")
    obs = observation_rows(payload_line_rows(picked)).dropDuplicates(["fetch_id", "line_no"])
    return obs.join(chosen, "fetch_id")


def series_arrays(bodies: DataFrame) -> DataFrame:
    """Each payload's ``dates`` and ``values`` as two arrays in line order, in place of its ``content``.

    An observation takes 12 bytes this way, and a row of its own about a hundred.
    """
    keep = [c for c in bodies.columns if c != "content"]
    texts = bodies.select(*keep, lines.payload_text_lines(F.col("content")).alias("_lines"))

    def parsed(line: Column) -> Column:
        fields = lines.parse_line(line)
        return F.struct(fields["obs_date"].alias("obs_date"), fields["value"].alias("value"))

    data = F.filter(F.slice("_lines", F.lit(2), F.size("_lines")), lambda line: line != "")
    return texts.select(*keep, F.transform(data, parsed).alias("_series")).select(
        *keep, F.col("_series.obs_date").alias("dates"), F.col("_series.value").alias("values"))


def latest_valid_fetch(snapshots: DataFrame) -> DataFrame:
    """Each source's newest valid fetch (fetched_at, then fetch_id)."""
    valid = validated_fetches(snapshots).filter(F.col("is_valid"))
    return fetch_log.latest_fetch_per_source(valid).select("fetch_id", "source_id", "fetched_at", "md5", "size")


def latest_observations(snapshots: DataFrame) -> DataFrame:
    """Per source, the typed series of its newest well-formed payload."""
    chosen = fetch_log.materialize(latest_valid_fetch(snapshots).select("fetch_id", "source_id"))
    return observations_of(snapshots, chosen).select("source_id", "obs_date", "value", "fetch_id")


def observation_restatements(snapshots: DataFrame) -> DataFrame:
    """Observations whose value changed between consecutive differing valid payloads of a source."""
    valid = validated_fetches(snapshots).filter(F.col("is_valid"))
    points = fetch_log.change_points(valid).filter(F.col("changed") & F.col("prev_fetch_id").isNotNull())
    pairs = fetch_log.materialize(points.select("source_id", "fetch_id", "prev_fetch_id"))
    needed = pairs.select("fetch_id").union(pairs.select(F.col("prev_fetch_id").alias("fetch_id"))).distinct()
    # Read twice below (as the new and the previous payload), so parsed once and kept.
    obs = fetch_log.materialize(
        observations_of(snapshots, needed).select("fetch_id", "obs_date", "value").filter(F.col("obs_date").isNotNull()))
    cur = pairs.join(obs.withColumnRenamed("value", "new_value"), "fetch_id")
    prev = obs.select(F.col("fetch_id").alias("prev_fetch_id"), "obs_date", F.col("value").alias("old_value"))
    both = cur.join(prev, ["prev_fetch_id", "obs_date"])
    return (both.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select("source_id", "fetch_id", "prev_fetch_id", "obs_date", "old_value", "new_value"))


def first_release_values(snapshots: DataFrame) -> DataFrame:
    """Per source and date: first published value and when, latest value and number of distinct values.

    Fetches that repeat the payload before them add nothing to any of these and are not parsed.
    """
    points = fetch_log.change_points(validated_fetches(snapshots).filter(F.col("is_valid"))).filter("changed")
    valid = fetch_log.materialize(points.select("fetch_id", "source_id", "fetched_at"))
    obs = observations_of(snapshots, valid).filter(F.col("value").isNotNull() & F.col("obs_date").isNotNull())
    order = F.struct(*fetch_log.fetch_order())
    return (obs.groupBy("source_id", "obs_date")
            .agg(F.min_by(F.struct("value", "fetched_at"), order).alias("_first"),
                 F.max_by("value", order).alias("latest_value"),
                 F.count_distinct("value").alias("n_values"))
            .select("source_id", "obs_date", F.col("_first.value").alias("first_value"),
                    F.col("_first.fetched_at").alias("first_seen_at"), "latest_value", "n_values"))


def series_calendar_check(asset_sources: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Gaps and irregular steps of each source's newest valid series against its stated frequency."""
    obs = latest_observations(snapshots)
    sources = obs.select("source_id").distinct()
    dated = obs.filter(F.col("obs_date").isNotNull()).join(
        asset_sources.select("source_id", "frequency"), "source_id", "left")
    w = Window.partitionBy("source_id").orderBy("obs_date")
    steps = dated.withColumn("_expected", calendar.expected_next(F.lag("obs_date").over(w), F.col("frequency")))
    per_source = steps.groupBy("source_id").agg(
        F.count("*").alias("n_obs"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.count_if(F.col("obs_date") > F.col("_expected")).alias("_gaps"),
        F.count_if(F.col("obs_date") < F.col("_expected")).alias("_irregular"))
    freq = asset_sources.select("source_id", F.col("frequency").alias("_freq"))
    out = sources.join(per_source, "source_id", "left").join(freq, "source_id", "left")
    is_known = F.col("_freq").isin("M", "Q", "W", "D")
    return out.select("source_id", F.col("_freq").alias("frequency"),
                      F.coalesce(F.col("n_obs"), F.lit(0)).cast("long").alias("n_obs"), "first_date", "last_date",
                      F.when(is_known, F.coalesce(F.col("_gaps"), F.lit(0))).cast("long").alias("n_gaps"),
                      F.when(is_known, F.coalesce(F.col("_irregular"), F.lit(0))).cast("long").alias("n_irregular"))


def missing_value_report(snapshots: DataFrame) -> DataFrame:
    """Per source: missing values in its newest valid payload and whether the newest observation is missing."""
    obs = latest_observations(snapshots)
    return (obs.groupBy("source_id")
            .agg(F.count("*").alias("n_obs"),
                 F.count_if(F.col("value").isNull()).alias("n_missing"),
                 F.max_by(F.col("value").isNull(), F.col("obs_date")).alias("last_missing"))
            .select("source_id", "n_obs", "n_missing", (F.col("n_missing") / F.col("n_obs")).alias("share_missing"),
                    "last_missing"))


# Checking SQL (DuckDB, over views named like the tables) stating what each query returns. Line
# counts come from LF bytes, so they hold for payloads that are not valid UTF-8 as well.
_DATA_LINE = r"\d{4}-\d{2}-\d{2},(\.|[+-]?(\d+\.?\d*|\.\d+))?"

VALIDATION_CTE = rf"""bodies AS (
    SELECT DISTINCT ON (fetch_id) fetch_id, source_id, fetched_at, md5(content) AS md5,
           octet_length(content)::BIGINT AS size,
           CASE WHEN starts_with(hex(content), 'EFBBBF') THEN unhex(substr(hex(content), 7)) ELSE content END AS body
    FROM snapshots WHERE content IS NOT NULL ORDER BY fetch_id),
texts AS (
    SELECT *, try(decode(body)) AS txt,
           len(list_filter(regexp_extract_all(hex(body), '..'), lambda b: b = '0A')) AS n_lf,
           ends_with(hex(body), '0A') OR octet_length(body) = 0 AS ends_lf
    FROM bodies),
split AS (
    SELECT *, CASE WHEN string_split_regex(txt, '\r?\n')[-1] = '' THEN string_split_regex(txt, '\r?\n')[1:-2]
                   ELSE string_split_regex(txt, '\r?\n') END AS lines,
           greatest(n_lf + 1 - CASE WHEN ends_lf THEN 1 ELSE 0 END - 1, 0)::BIGINT AS n_rows
    FROM texts),
validation AS (
    SELECT fetch_id, source_id, fetched_at, md5, size, txt, lines, n_rows,
           CASE WHEN octet_length(body) = 0 THEN 'empty'
                WHEN txt IS NULL THEN 'not_utf8'
                WHEN NOT coalesce(len(string_split(lines[1], ',')) = 2
                                  AND string_split(lines[1], ',')[1] IN ('DATE', 'observation_date'), false)
                THEN 'bad_header'
                WHEN len(lines) < 2 THEN 'no_rows'
                WHEN len(list_filter(lines[2:], lambda x: NOT regexp_full_match(x, '{_DATA_LINE}')
                                     OR try_strptime(substr(x, 1, 10), '%Y-%m-%d') IS NULL)) > 0 THEN 'bad_line'
                WHEN list_sort(list_distinct(list_transform(lines[2:], lambda x: substr(x, 1, 10))))
                     <> list_transform(lines[2:], lambda x: substr(x, 1, 10)) THEN 'dates_not_increasing'
           END AS reason
    FROM split)"""

# Observations of the valid payloads chosen by __SOURCE__ (the newest per source, or all of them).
LATEST_OBSERVATIONS_CTE = VALIDATION_CTE + r""",
newest AS (
    SELECT * FROM validation WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY fetched_at DESC, fetch_id DESC) = 1),
valid_lines AS (
    SELECT fetch_id, source_id, fetched_at, i - 1 AS line_no, lines[i] AS line
    FROM (SELECT *, unnest(range(2, len(lines) + 1)) AS i FROM __SOURCE__)),
observed AS (
    SELECT fetch_id, source_id, fetched_at, line_no,
           try_strptime(string_split(line, ',')[1], '%Y-%m-%d')::DATE AS obs_date,
           CASE WHEN regexp_full_match(string_split(line, ',')[2], '[+-]?(\d+\.?\d*|\.\d+)')
                THEN try_cast(string_split(line, ',')[2] AS DECIMAL(18, 3)) END AS value
    FROM valid_lines)"""



def _observations_cte(source: str) -> str:
    return LATEST_OBSERVATIONS_CTE.replace("__SOURCE__", source)


PAYLOAD_VALIDATION_SQL = f"""
WITH {VALIDATION_CTE}
SELECT fetch_id, reason IS NULL AS is_valid, reason, n_rows FROM validation"""

LATEST_OBSERVATIONS_SQL = f"""
WITH {_observations_cte("newest")}
SELECT source_id, obs_date, value, fetch_id FROM observed"""

MISSING_VALUE_REPORT_SQL = f"""
WITH {_observations_cte("newest")}
SELECT source_id, count(*)::BIGINT AS n_obs, count(*) FILTER (WHERE value IS NULL)::BIGINT AS n_missing,
       count(*) FILTER (WHERE value IS NULL) / count(*) AS share_missing,
       arg_max(value IS NULL, obs_date) AS last_missing
FROM observed GROUP BY source_id"""

FIRST_RELEASE_VALUES_SQL = f"""
WITH {_observations_cte("(SELECT * FROM validation WHERE reason IS NULL)")}
SELECT source_id, obs_date, first(value ORDER BY fetched_at, fetch_id) AS first_value,
       first(fetched_at ORDER BY fetched_at, fetch_id) AS first_seen_at,
       last(value ORDER BY fetched_at, fetch_id) AS latest_value, count(DISTINCT value)::BIGINT AS n_values
FROM observed WHERE value IS NOT NULL AND obs_date IS NOT NULL GROUP BY source_id, obs_date"""

OBSERVATION_RESTATEMENTS_SQL = f"""
WITH {_observations_cte("(SELECT * FROM validation WHERE reason IS NULL)")},
pairs AS (
    SELECT * FROM (
        SELECT source_id, fetch_id, md5, size,
               lag(fetch_id) OVER w AS prev_fetch_id, lag(md5) OVER w AS prev_md5, lag(size) OVER w AS prev_size
        FROM validation WHERE reason IS NULL WINDOW w AS (PARTITION BY source_id ORDER BY fetched_at, fetch_id))
    WHERE prev_fetch_id IS NOT NULL AND (md5 <> prev_md5 OR size <> prev_size))
SELECT p.source_id, p.fetch_id, p.prev_fetch_id, n.obs_date, o.value AS old_value, n.value AS new_value
FROM pairs p JOIN observed n ON n.fetch_id = p.fetch_id
JOIN observed o ON o.fetch_id = p.prev_fetch_id AND o.obs_date = n.obs_date
WHERE o.value IS DISTINCT FROM n.value"""

SERIES_CALENDAR_CHECK_SQL = f"""
WITH {_observations_cte("newest")},
steps AS (
    SELECT o.source_id, o.obs_date, a.frequency, lag(o.obs_date) OVER (PARTITION BY o.source_id ORDER BY o.obs_date) AS prev
    FROM observed o LEFT JOIN asset_sources a USING (source_id) WHERE o.obs_date IS NOT NULL),
expected AS (
    SELECT *, CASE frequency WHEN 'M' THEN (prev + INTERVAL 1 MONTH)::DATE WHEN 'Q' THEN (prev + INTERVAL 3 MONTH)::DATE
                   WHEN 'W' THEN (prev + INTERVAL 7 DAY)::DATE
                   WHEN 'D' THEN (prev + CASE dayofweek(prev) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END)::DATE END AS nxt
    FROM steps),
per_source AS (
    SELECT source_id, count(*)::BIGINT AS n_obs, min(obs_date) AS first_date, max(obs_date) AS last_date,
           count(*) FILTER (WHERE obs_date > nxt)::BIGINT AS gaps, count(*) FILTER (WHERE obs_date < nxt)::BIGINT AS irregular
    FROM expected GROUP BY source_id)
SELECT s.source_id, a.frequency, coalesce(p.n_obs, 0)::BIGINT AS n_obs, p.first_date, p.last_date,
       CASE WHEN a.frequency IN ('M', 'Q', 'W', 'D') THEN coalesce(p.gaps, 0) END::BIGINT AS n_gaps,
       CASE WHEN a.frequency IN ('M', 'Q', 'W', 'D') THEN coalesce(p.irregular, 0) END::BIGINT AS n_irregular
FROM (SELECT DISTINCT source_id FROM observed) s LEFT JOIN per_source p USING (source_id)
LEFT JOIN asset_sources a USING (source_id)"""
