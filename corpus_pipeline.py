"""From raw documents to a training corpus, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that it
keeps. ``run`` applies all stages and writes the result of each as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import benchmarks, mixing, near_copies, passages, quality
from tidemark.llm.tables import read, settle


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a unique ``_row``, as ids may repeat or be null. The numbers are written, so that they stay."""
    return settle(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def without(rows: DataFrame, rejected: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents whose ``_row`` was not rejected.

    The rejected numbers are written first. The planner then knows their size,
    and moves texts to them only if they are too many to be sent to all tasks.
    """
    return rows.join(settle(rejected.select("_row"), "rejected"), "_row", "left_anti").select(docs.columns)


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the text rules and lie in their language's perplexity band."""
    rows = numbered(docs)
    labels = (rows.select("_row", "doc_id").join(read(spark, sf_dir, "labels"), "doc_id")
              .selectExpr("_row", "quality = 1 as good"))
    return without(rows, quality.judge(rows, id_col="_row", labels=labels).filter("kept is not true"), docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that earlier ones hold; those with no text left go."""
    found = passages.drop_repeats(numbered(docs), id_col="_row").filter("words_removed = 0 or trim(text) != ''")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    rows = numbered(docs)
    return without(rows, near_copies.near_copies(rows, id_col="_row").filter("kept is not true"), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark passages make up less than a twentieth of.

    Equal texts are judged alike, so the digest of a text stands for its rows, and they need not be numbered.
    """
    rows = docs.withColumn("_row", F.md5("text"))
    found = benchmarks.report(rows, read(spark, sf_dir, "benchmark"), id_col="_row")
    return without(rows, found.filter("contaminated"), docs)


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with flattened shares of sources, languages and topics, with how many ``copies`` to use of each document."""
    topics = docs.withColumn("topic", mixing.topic(F.coalesce("text", F.lit(""))))
    return mixing.mix(topics).filter("sampled").drop("sampled")


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", keep_one_near_copy),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", sample_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
