"""Dataset settings and source catalog checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import keys
from tidemark.operators import sql_fragments as _sql

# Publishing limits, inclusive: a dataset name of exactly 53 characters and a
# product name of exactly 72 characters pass.
MAX_DATASET_NAME = 53
MAX_PRODUCT_NAME = 72


def asset_keys(asset_sources: DataFrame) -> DataFrame:
    """Object name and storage key of every source."""
    return keys.with_object_key(asset_sources).select("source_id", "dataset_name", "object_name", "object_key")


def has_product(product_id) -> "F.Column":
    """A product id that links a dataset to a product: not null, not empty, not 'blank'."""
    return product_id.isNotNull() & (product_id != "") & (product_id != "blank")


def dataset_id(arn) -> "F.Column":
    """Text after the first '/' of a dataset ARN; null without one."""
    return F.get(F.split(arn, "/", 2), 1)


def validate_data_sets(data_sets: DataFrame) -> DataFrame:
    """Derive each dataset's id and list the settings rules it violates, in rule order."""
    ds_id = dataset_id(F.col("dataset_arn"))
    name = F.col("dataset_name")
    checks = [
        (F.col("bucket").isNull() | (F.col("bucket") == ""), "empty_bucket"),
        (name == "", "empty_dataset_name"),
        (ds_id.isNull() | (ds_id == ""), "bad_dataset_arn"),
        (F.col("product_id").isNull() | (F.col("product_id") == ""), "empty_product_id"),
        (F.char_length(name) > MAX_DATASET_NAME, "dataset_name_too_long"),
        (F.char_length(F.col("product_name")) > MAX_PRODUCT_NAME, "product_name_too_long"),
    ]
    violations = F.array_compact(F.array(*[F.when(cond, F.lit(label)) for cond, label in checks]))
    return (data_sets.select("dataset_name", ds_id.alias("dataset_id"), violations.alias("violations"))
            .withColumn("is_valid", F.size("violations") == 0))


def key_collisions(asset_sources: DataFrame) -> DataFrame:
    """Storage keys that two or more sources map to."""
    keyed = keys.with_object_key(asset_sources)
    return (keyed.groupBy("bucket", "object_key")
            .agg(F.count_distinct("source_id").alias("n_sources"),
                 F.sort_array(F.collect_set("source_id")).alias("source_ids"))
            .filter(F.col("n_sources") >= 2))


def shared_source_urls(asset_sources: DataFrame) -> DataFrame:
    """URLs that feed more than one source."""
    return (asset_sources.groupBy("url")
            .agg(F.count("*").alias("n_sources"),
                 F.array_sort(F.collect_list("source_id")).alias("source_ids"),
                 F.array_sort(F.collect_set("dataset_name")).alias("datasets"))
            .filter(F.col("n_sources") >= 2))


def product_link_check(data_sets: DataFrame, products: DataFrame) -> DataFrame:
    """Missing, unused and shared products between dataset settings and the product list."""
    used = (data_sets.filter(has_product(F.col("product_id")))
            .groupBy("product_id").agg(F.count("*").alias("n_datasets")))
    known = products.select("product_id").distinct().withColumn("in_products", F.lit(True))
    joined = used.join(known, "product_id", "full_outer")
    n = F.coalesce(F.col("n_datasets"), F.lit(0)).cast("long")
    in_products = F.coalesce(F.col("in_products"), F.lit(False))
    issue = (F.when(~in_products, F.lit("missing_product"))
             .when(n == 0, F.lit("unused_product"))
             .when(n > 1, F.lit("shared_product")))
    return joined.select("product_id", n.alias("n_datasets"), in_products.alias("in_products"), issue.alias("issue"))


# Checking SQL (DuckDB, over views named like the tables) stating what each query returns.
ASSET_KEYS_SQL = f"""
SELECT source_id, dataset_name, {_sql.object_name()} AS object_name, {_sql.object_key()} AS object_key
FROM asset_sources"""

VALIDITY_CTE = """validity AS (
    SELECT dataset_name, dataset_id, violations, len(violations) = 0 AS is_valid FROM (
        SELECT dataset_name, dataset_id, list_filter([
            CASE WHEN bucket IS NULL OR bucket = '' THEN 'empty_bucket' END,
            CASE WHEN dataset_name = '' THEN 'empty_dataset_name' END,
            CASE WHEN dataset_id IS NULL OR dataset_id = '' THEN 'bad_dataset_arn' END,
            CASE WHEN product_id IS NULL OR product_id = '' THEN 'empty_product_id' END,
            CASE WHEN length(dataset_name) > 53 THEN 'dataset_name_too_long' END,
            CASE WHEN length(product_name) > 72 THEN 'product_name_too_long' END], lambda x: x IS NOT NULL) AS violations
        FROM (SELECT *, CASE WHEN strpos(dataset_arn, '/') > 0
                             THEN substr(dataset_arn, strpos(dataset_arn, '/') + 1) END AS dataset_id FROM data_sets)))"""

VALIDATE_DATA_SETS_SQL = f"""
WITH {VALIDITY_CTE}
SELECT dataset_name, dataset_id, violations, is_valid FROM validity"""

KEY_COLLISIONS_SQL = f"""
WITH k AS (SELECT source_id, bucket, {_sql.object_key()} AS object_key FROM asset_sources)
SELECT bucket, object_key, count(DISTINCT source_id)::BIGINT AS n_sources, list_sort(list(DISTINCT source_id)) AS source_ids
FROM k GROUP BY bucket, object_key HAVING count(DISTINCT source_id) >= 2"""

SHARED_SOURCE_URLS_SQL = """
SELECT url, count(*)::BIGINT AS n_sources, list_sort(list(source_id)) AS source_ids,
       list_sort(list(DISTINCT dataset_name)) AS datasets
FROM asset_sources GROUP BY url HAVING count(*) >= 2"""

PRODUCT_LINK_CHECK_SQL = """
WITH used AS (
    SELECT product_id, count(*)::BIGINT AS n FROM data_sets
    WHERE product_id IS NOT NULL AND product_id <> '' AND product_id <> 'blank' GROUP BY product_id),
ids AS (SELECT product_id FROM used UNION SELECT product_id FROM products)
SELECT i.product_id, coalesce(u.n, 0)::BIGINT AS n_datasets, p.product_id IS NOT NULL AS in_products,
       CASE WHEN p.product_id IS NULL THEN 'missing_product' WHEN coalesce(u.n, 0) = 0 THEN 'unused_product'
            WHEN u.n > 1 THEN 'shared_product' END AS issue
FROM ids i LEFT JOIN used u USING (product_id) LEFT JOIN (SELECT DISTINCT product_id FROM products) p USING (product_id)"""
