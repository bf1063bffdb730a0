"""Web archives in WARC format in which every payload is stored once.

Record headers are shuffled by payload digest to find the first record of each
payload. Later records refer to it as revisits and carry no payload.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import settle

# Shorter payloads are stored each time: a revisit record would take as much room.
MIN_REVISIT_BYTES = 100
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_revisits(headers: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """The records among ``(id, digest, bytes)`` whose payload a smaller id has too, with that first id as ``refers_to``."""
    large = headers.filter((F.col("bytes") >= min_bytes) & F.col("id").isNotNull())
    firsts = large.groupBy("digest").agg(F.min("id").alias("refers_to"), F.max("id").alias("last")) \
        .filter("refers_to < last").drop("last")
    return large.select("id", "digest").distinct().join(firsts, "digest").filter("id > refers_to")


def _header(name: str, value: Column) -> Column:
    """One header line; none for null, and no line breaks or control characters within."""
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), F.regexp_replace(value.cast("string"), r"[\x00-\x20\x7F]", "%20")),
                      F.lit(""))


def write_archives(pages: DataFrame, path: str, date: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> None:
    """Write one WARC record per page below ``path``, payloads of at least 100 bytes only once.

    ``date`` is the capture time that goes into the headers, in ISO format. Of
    equal payloads the record with the smallest id is the response. Files are
    gzip-compressed. Null payloads are empty, a null url gives no target
    header, and a page without an id is always a response.
    """
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                         F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    pages = pages.withColumns({"bytes": F.octet_length("payload").cast("long"),
                               "digest": F.sha2(F.col("payload").cast("binary"), 256)})
    revisits = settle(resolve_revisits(pages.select("id", "digest", "bytes")), "revisits")
    records = pages.join(revisits, ["id", "digest"], "left")
    revisit = F.col("refers_to").isNotNull()
    head = F.concat(
        F.lit("WARC/1.1"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.format_string("<urn:page:%s>", "id")),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _header("WARC-Payload-Length", F.col("bytes")),
        _header("WARC-Refers-To", F.when(revisit, F.format_string("<urn:page:%s>", "refers_to"))),
        _header("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        _header("Content-Type", F.lit("text/html")),
        _header("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes"))))
    body = F.when(revisit, "").otherwise(F.col("payload"))
    records.select(F.concat(head, F.lit(RECORD_END), body)).write.option("lineSep", RECORD_END) \
        .option("compression", "gzip").text(path)


def _parse(batches):
    """Cut the byte stream of whole archives, which arrives line by line, into records by their stated lengths."""
    lines, missing = [], None
    for batch in batches:
        records = []
        for line in batch.column(0).to_pylist():
            lines.append(line)
            if missing is None:
                if line == b"\r" and len(lines) > 1:
                    fields = dict(x.rstrip(b"\r").decode().split(": ", 1) for x in lines[1:-1])
                    missing, lines = int(fields["Content-Length"]) + len(RECORD_END), []
            else:
                missing -= len(line) + 1
                if not missing:
                    payload = b"\n".join(lines)[:1 - len(RECORD_END)]
                    records.append((list(fields.items()), payload))
                    lines, missing = [], None
        fields_type = pa.map_(pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in records], fields_type),
                                          pa.array([r[1] for r in records], pa.binary())], ["headers", "payload"])
    if lines:
        raise ValueError("an archive ends within a record")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``: a map of ``headers`` and the ``payload``.

    A gzip file is never split, so one task sees its lines in order.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(_parse, "headers map<string,string>, payload binary")


def summarise(records: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Per record its page, payload length and digest, type, and the page that a revisit refers to.

    Length and digest of responses are computed from the payload as read;
    those of revisits are in their headers.
    """
    def page(header: str) -> Column:
        return F.regexp_extract(F.col("headers")[header], "^<urn:page:(.*)>$", 1)

    revisit = F.col("headers")["WARC-Type"] == "revisit"
    refers = F.when(revisit, page("WARC-Refers-To")).cast(id_type)
    return records.select(
        F.nullif(page("WARC-Record-ID"), F.lit("null")).cast(id_type).alias("page_id"),
        F.when(revisit, F.col("headers")["WARC-Payload-Length"].cast("long"))
        .otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.substring(F.col("headers")["WARC-Payload-Digest"], 8, 64))
        .otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        F.col("headers")["WARC-Type"].alias("record_type"), refers.alias("refers_to"))
