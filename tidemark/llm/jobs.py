"""Each operator applied to the corpus tables below ``root``, as ``(spark, root)`` functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import archives, benchmarks, languages, mixing, near_copies, passages, pseudonyms, quality, secrets
from tidemark.llm.tables import read
from tidemark.session import fresh_dir

CAPTURE_DATE = "2026-01-01T00:00:00Z"
# Pseudonyms stay linked only under one key; a deployment passes its own to ``pseudonyms.pseudonymise``.
PSEUDONYM_KEY = b"tidemark example key"


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives that hold each payload once, and summarise the records read back."""
    path = fresh_dir(spark, "archives")
    archives.write_archives(read(spark, root, "pages"), path, CAPTURE_DATE)
    return archives.summarise(archives.read_archives(spark, path))


def sample_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Sampling probability, draw and copies of every document, for flattened shares of sources, languages and topics."""
    docs = read(spark, root, "documents").withColumn("topic", mixing.topic(F.coalesce("text", F.lit(""))))
    return mixing.mix(docs).select("doc_id", *mixing.MARGINS, "tokens", "probability", "sampled", "expected_copies", "copies")


def drop_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that earlier ones hold."""
    return passages.drop_repeats(read(spark, root, "documents"))


def pseudonymise_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data."""
    return pseudonyms.pseudonymise(read(spark, root, "documents"), PSEUDONYM_KEY)


def scan_document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.scan_secrets(read(spark, root, "documents"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles share at least 85 % of their union."""
    return near_copies.near_copies(read(spark, root, "documents"), shingle_words=3, percent=85)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    return benchmarks.report(read(spark, root, "documents"), read(spark, root, "benchmark"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    labels = read(spark, root, "labels").selectExpr("doc_id", "quality = 1 as good")
    return quality.judge(read(spark, root, "documents"), labels=labels)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest is held out to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = languages.identify(read(spark, root, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
