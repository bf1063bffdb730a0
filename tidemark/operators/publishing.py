"""Publishing to marketplace products: change-set requests, outcomes and status boards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import keys
from tidemark.operators import catalog, fetch_log, imports, revisions as revs
from tidemark.operators import sql_fragments as _sql
from tidemark.operators.imports import IMPORT_STATUS_CTE

CHANGE_TYPE = "AddRevisions"


def successful_receipts(receipts: DataFrame) -> DataFrame:
    """Revisions with at least one accepted change set (non-empty change_set_id)."""
    return receipts.filter(F.col("change_set_id").isNotNull() & (F.col("change_set_id") != "")).select(
        "revision_id").distinct()


def linked_datasets(data_sets: DataFrame) -> DataFrame:
    return data_sets.filter(catalog.has_product(F.col("product_id")))


def product_change_sets(revisions: DataFrame, data_sets: DataFrame, products: DataFrame,
                        receipts: DataFrame) -> DataFrame:
    """Requests adding finalized, unacknowledged revisions to their product.

    ``details`` is compact JSON: ``{"DataSetArn":...,"RevisionArns":[...]}``.
    """
    final = revisions.filter(F.col("finalized")).select("revision_id", "dataset_name", "revision_arn")
    ds = linked_datasets(data_sets).select("dataset_name", "product_id", "dataset_arn")
    prods = products.select("product_id", "entity_identifier", "entity_type")
    details = F.to_json(F.struct(F.col("dataset_arn").alias("DataSetArn"),
                                 F.array(F.col("revision_arn")).alias("RevisionArns")))
    return (final.join(ds, "dataset_name").join(prods, "product_id")
            .join(successful_receipts(receipts), "revision_id", "left_anti")
            .select("revision_id", F.lit(CHANGE_TYPE).alias("change_type"), "entity_identifier", "entity_type",
                    details.alias("details")))


def run_outcomes(revisions: DataFrame, events: DataFrame, data_sets: DataFrame, receipts: DataFrame) -> DataFrame:
    """Publishing result of every revision, first matching rule wins."""
    state = imports.import_status(events).select("revision_id", F.col("state").alias("_import_state"))
    ds = data_sets.select("dataset_name", F.col("product_id").alias("_product_id"), F.lit(True).alias("_has_ds"))
    ok = successful_receipts(receipts).withColumn("_published", F.lit(True))
    joined = (revisions.select("revision_id", "dataset_name", "finalized")
              .join(state, "revision_id", "left").join(ds, "dataset_name", "left").join(ok, "revision_id", "left"))
    no_product = F.col("_has_ds").isNull() | ~catalog.has_product(F.col("_product_id"))
    outcome = (F.when(F.col("_import_state") == "failed", F.struct(F.lit("import_failed"), F.lit(None).cast("int")))
               .when(~F.col("finalized"), F.struct(F.lit("not_finalized"), F.lit(500)))
               .when(no_product, F.struct(F.lit("initial_revision"), F.lit(None).cast("int")))
               .when(F.col("_published").isNotNull(), F.struct(F.lit("published"), F.lit(200)))
               .otherwise(F.struct(F.lit("publish_failed"), F.lit(500))))
    return joined.select("revision_id", "dataset_name", outcome.alias("_o")).select(
        "revision_id", "dataset_name", F.col("_o.col1").alias("outcome"), F.col("_o.col2").alias("status_code"))


def unacknowledged_revisions(revisions: DataFrame, data_sets: DataFrame, receipts: DataFrame) -> DataFrame:
    """Finalized revisions of product-linked datasets never added to the product."""
    counts = receipts.groupBy("revision_id").agg(F.count("*").alias("_n"))
    final = revisions.filter(F.col("finalized")).select("revision_id", "dataset_name", "created_at")
    return (final.join(linked_datasets(data_sets).select("dataset_name"), "dataset_name", "left_semi")
            .join(successful_receipts(receipts), "revision_id", "left_anti")
            .join(counts, "revision_id", "left")
            .select("revision_id", "dataset_name", "created_at",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_receipts"))
            .withColumn("refused", F.col("n_receipts") > 0))


def dataset_status_board(data_sets: DataFrame, asset_sources: DataFrame, snapshots: DataFrame,
                         revisions: DataFrame, events: DataFrame, receipts: DataFrame) -> DataFrame:
    """One status line per dataset: settings, sources, fetches, failures and newest revision."""
    valid = catalog.validate_data_sets(data_sets).select("dataset_name", "is_valid")
    n_sources = asset_sources.groupBy("dataset_name").agg(F.count("*").alias("n_sources"))
    rows = fetch_log.fetches(snapshots)
    last_fetch = rows.groupBy("dataset_name").agg(F.max("fetched_at").alias("last_fetch_at"))
    failing = (fetch_log.latest_fetch_per_source(rows).filter(F.col("failed"))
               .groupBy("dataset_name").agg(F.count_distinct("source_id").alias("n_failing")))
    newest = revs.latest_revision(data_sets, revisions).select(
        "dataset_name", F.col("revision_id").alias("latest_revision_id"), F.col("finalized").alias("latest_finalized"))
    outcomes = run_outcomes(revisions, events, data_sets, receipts).select(
        F.col("revision_id").alias("latest_revision_id"), F.col("outcome").alias("latest_outcome"))
    board = (data_sets.select("dataset_name").join(valid, "dataset_name", "left")
             .join(n_sources, "dataset_name", "left").join(last_fetch, "dataset_name", "left")
             .join(failing, "dataset_name", "left").join(newest, "dataset_name", "left")
             .join(outcomes, "latest_revision_id", "left"))
    return board.select("dataset_name", "is_valid",
                        F.coalesce(F.col("n_sources"), F.lit(0)).cast("long").alias("n_sources"),
                        "last_fetch_at",
                        F.coalesce(F.col("n_failing"), F.lit(0)).cast("long").alias("n_failing"),
                        "latest_revision_id", "latest_finalized", "latest_outcome")


def initial_publication(data_sets: DataFrame, asset_sources: DataFrame, snapshots: DataFrame,
                        revisions: DataFrame, as_of) -> DataFrame:
    """For datasets never revised: settings validity and whether every source has a payload to publish."""
    as_of = F.lit(as_of).cast("timestamp")
    fresh = data_sets.join(revisions.select("dataset_name"), "dataset_name", "left_anti")
    valid = catalog.validate_data_sets(fresh).select("dataset_name", F.col("is_valid").alias("settings_valid"))
    ready_ids = (snapshots.filter(F.col("content").isNotNull() & (F.col("fetched_at") <= as_of))
                 .select("source_id").distinct().withColumn("_ready", F.lit(True)))
    sources = (keys.with_object_key(asset_sources.join(fresh.select("dataset_name"), "dataset_name", "left_semi"))
               .join(ready_ids, "source_id", "left"))
    per_ds = sources.groupBy("dataset_name").agg(
        F.count("*").alias("n_sources"),
        F.count_if(F.col("_ready").isNotNull()).alias("n_ready"),
        F.count_distinct(F.when(F.col("_ready").isNotNull(), F.col("object_key"))).alias("n_keys"))
    out = fresh.select("dataset_name").join(valid, "dataset_name", "left").join(per_ds, "dataset_name", "left")
    n_sources = F.coalesce(F.col("n_sources"), F.lit(0)).cast("long")
    n_ready = F.coalesce(F.col("n_ready"), F.lit(0)).cast("long")
    n_keys = F.coalesce(F.col("n_keys"), F.lit(0)).cast("long")
    publishable = F.col("settings_valid") & (n_sources > 0) & (n_ready == n_sources) & (n_keys == n_ready)
    return out.select("dataset_name", n_sources.alias("n_sources"), n_ready.alias("n_ready"), n_keys.alias("n_keys"),
                      "settings_valid", publishable.alias("publishable"),
                      F.when(publishable, F.ceil(n_keys / F.lit(100))).otherwise(F.lit(0)).cast("long")
                      .alias("n_import_jobs"))


# Checking SQL (DuckDB, over views named like the tables) stating what each query returns.
_LINKED = "d.product_id IS NOT NULL AND d.product_id <> '' AND d.product_id <> 'blank'"
_ACCEPTED = ("(SELECT DISTINCT revision_id FROM change_set_receipts "
             "WHERE change_set_id IS NOT NULL AND change_set_id <> '')")

PRODUCT_CHANGE_SETS_SQL = f"""
SELECT r.revision_id, 'AddRevisions' AS change_type, p.entity_identifier, p.entity_type,
       '{{"DataSetArn":' || to_json(d.dataset_arn) || ',"RevisionArns":[' || to_json(r.revision_arn) || ']}}' AS details
FROM revisions r JOIN data_sets d USING (dataset_name) JOIN products p ON p.product_id = d.product_id
WHERE r.finalized AND {_LINKED} AND r.revision_id NOT IN {_ACCEPTED}"""

OUTCOMES_CTE = f"""{IMPORT_STATUS_CTE},
outcomes AS (
    SELECT r.revision_id, r.dataset_name,
           CASE WHEN s.state = 'failed' THEN 'import_failed' WHEN NOT r.finalized THEN 'not_finalized'
                WHEN d.dataset_name IS NULL OR d.product_id IS NULL OR d.product_id IN ('', 'blank') THEN 'initial_revision'
                WHEN r.revision_id IN {_ACCEPTED} THEN 'published' ELSE 'publish_failed' END AS outcome
    FROM revisions r LEFT JOIN import_state s USING (revision_id) LEFT JOIN data_sets d USING (dataset_name))"""

RUN_OUTCOMES_SQL = f"""
WITH {OUTCOMES_CTE}
SELECT revision_id, dataset_name, outcome,
       CASE outcome WHEN 'not_finalized' THEN 500 WHEN 'published' THEN 200 WHEN 'publish_failed' THEN 500 END::INT
       AS status_code
FROM outcomes"""

UNACKNOWLEDGED_REVISIONS_SQL = f"""
SELECT r.revision_id, r.dataset_name, r.created_at, coalesce(c.n, 0)::BIGINT AS n_receipts, coalesce(c.n, 0) > 0 AS refused
FROM revisions r JOIN data_sets d USING (dataset_name)
LEFT JOIN (SELECT revision_id, count(*) AS n FROM change_set_receipts GROUP BY revision_id) c USING (revision_id)
WHERE r.finalized AND {_LINKED} AND r.revision_id NOT IN {_ACCEPTED}"""

DATASET_STATUS_BOARD_SQL = f"""
WITH {catalog.VALIDITY_CTE}, {_sql.FETCHES_CTE}, {OUTCOMES_CTE},
latest_fetch AS (
    SELECT * FROM fetches
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY fetched_at DESC, fetch_id DESC) = 1),
newest AS (
    SELECT dataset_name, revision_id, finalized FROM revisions
    QUALIFY row_number() OVER (PARTITION BY dataset_name ORDER BY created_at DESC, revision_id DESC) = 1)
SELECT d.dataset_name, v.is_valid,
       (SELECT count(*) FROM asset_sources a WHERE a.dataset_name = d.dataset_name)::BIGINT AS n_sources,
       (SELECT max(fetched_at) FROM fetches f WHERE f.dataset_name = d.dataset_name) AS last_fetch_at,
       (SELECT count(DISTINCT source_id) FROM latest_fetch l WHERE l.dataset_name = d.dataset_name AND l.failed)::BIGINT
       AS n_failing,
       n.revision_id AS latest_revision_id, n.finalized AS latest_finalized, o.outcome AS latest_outcome
FROM data_sets d LEFT JOIN validity v USING (dataset_name) LEFT JOIN newest n USING (dataset_name)
LEFT JOIN outcomes o ON o.revision_id = n.revision_id"""


def initial_publication_sql(as_of_literal: str) -> str:
    """Checking SQL of :func:`initial_publication` at a timestamp literal."""
    return f"""
WITH {catalog.VALIDITY_CTE},
fresh AS (SELECT dataset_name FROM data_sets WHERE dataset_name NOT IN (SELECT dataset_name FROM revisions)),
ready AS (SELECT DISTINCT source_id FROM snapshots
          WHERE content IS NOT NULL AND fetched_at <= TIMESTAMPTZ '{as_of_literal}'),
src AS (SELECT a.dataset_name, a.source_id, {_sql.object_key('a.dataset_name', 'a.asset_name')} AS object_key,
               r.source_id IS NOT NULL AS is_ready
        FROM asset_sources a LEFT JOIN ready r USING (source_id)),
agg AS (SELECT dataset_name, count(*) AS n_sources, count(*) FILTER (WHERE is_ready) AS n_ready,
               count(DISTINCT CASE WHEN is_ready THEN object_key END) AS n_keys
        FROM src GROUP BY dataset_name),
out AS (
    SELECT f.dataset_name, coalesce(a.n_sources, 0)::BIGINT AS n_sources, coalesce(a.n_ready, 0)::BIGINT AS n_ready,
           coalesce(a.n_keys, 0)::BIGINT AS n_keys, v.is_valid AS settings_valid
    FROM fresh f LEFT JOIN agg a USING (dataset_name) LEFT JOIN validity v USING (dataset_name))
SELECT *, settings_valid AND n_sources > 0 AND n_ready = n_sources AND n_keys = n_ready AS publishable,
       (CASE WHEN settings_valid AND n_sources > 0 AND n_ready = n_sources AND n_keys = n_ready
             THEN ceil(n_keys / 100) ELSE 0 END)::BIGINT AS n_import_jobs
FROM out"""
