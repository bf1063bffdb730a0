"""Fixed vectors for digests, storage names, line parsing and validation."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import digests, keys, lines


def _multipart_by_hashlib(data: bytes, part: int) -> str:
    parts = [data[i:i + part] for i in range(0, len(data), part)]
    joined = b"".join(hashlib.md5(p).digest() for p in parts)
    return f"{hashlib.md5(joined).hexdigest()}-{len(parts)}"


@pytest.mark.parametrize("content,expected_md5,expected_tag", [
    (b"", "d41d8cd98f00b204e9800998ecf8427e", "d41d8cd98f00b204e9800998ecf8427e-0"),
    (b"abc", "900150983cd24fb0d6963f7d28e17f72", "af5da9f45af7a300e3aded972f8ff687-1"),
    (b"abcd", "e2fc714c4727ee9395f324cd2e7f331f", "1243e2c5302cae4b559ce80dd1cefa6e-1"),
    (b"abcde", "ab56b4d92b40713acc5af89985d4b786", "aa933d75a4a9ae385721c4e8444e1eec-2"),
    (b"abcdefgh", "e8dc4081b13434b45189a720b77b6818", "cb93ad6c9c920e2602b79a11ded63ddb-2"),
    ("héé!".encode(), "84e844d8b4819174b5d5a538b6b738db", "1c924258b34c5a4e527518550857bff6-2"),
])
def test_digest_vectors(spark, content, expected_md5, expected_tag):
    df = spark.createDataFrame([(bytearray(content),)], "c binary")
    row = df.select(digests.md5_hex(F.col("c")).alias("m"), digests.multipart_etag(F.col("c"), 4).alias("t")).first()
    assert row.m == expected_md5
    assert row.t == expected_tag
    assert expected_tag == _multipart_by_hashlib(content, 4) or not content


def test_multipart_large_parts(spark):
    df = spark.range(1).select(F.unhex(F.repeat(F.lit("61"), 8388609)).alias("c"))
    row = df.select(digests.multipart_etag(F.col("c")).alias("t"),
                    digests.multipart_etag(F.col("c").substr(1, 8388608)).alias("t1")).first()
    assert row.t == "b62778a5dbf858d29ac84f718e3a8374-2"
    assert row.t1 == "412a5e563a3c3a4b53a016566fb35934-1"


def test_multipart_random_payloads_match_hashlib(spark):
    rng = random.Random(7)
    data = [bytes(rng.randrange(256) for _ in range(n)) for n in (1, 99, 100, 101, 1000, 2049)]
    df = spark.createDataFrame([(bytearray(d),) for d in data], "c binary")
    got = [r.t for r in df.select(digests.multipart_etag(F.col("c"), 100).alias("t")).collect()]
    assert got == [_multipart_by_hashlib(d, 100) for d in data]


@pytest.mark.parametrize("dataset,asset,key", [
    ("housing-permits", None, "housing-permits/dataset/housing-permits.csv"),
    ("My Data Set", None, "My Data Set/dataset/my_data_set.csv"),
    ("a/b", None, "a/b/dataset/b.csv"),
    ("a/b/C d", None, "a/b/C d/dataset/b/c_d.csv"),
    ("ds", "", "ds/dataset/.csv"),
    ("ds", "Total\tSA Ünit", "ds/dataset/total\tsa_ünit.csv"),
])
def test_object_keys(spark, dataset, asset, key):
    df = spark.createDataFrame([(dataset, asset)], "dataset_name string, asset_name string")
    assert keys.with_object_key(df).first().object_key == key


def test_unquote(spark):
    df = spark.createDataFrame([('"abc"',), ('abc',), ('"',), ('"a',), ('""',)], "t string")
    got = [r.u for r in df.select(digests.unquote(F.col("t")).alias("u")).collect()]
    assert got == ["abc", "abc", '"', '"a', ""]


@pytest.mark.parametrize("line,obs_date,value,corrupt", [
    ("1960-01-01,1000", "1960-01-01", "1000.000", False),
    ("1960-02-01,.", "1960-02-01", None, True),
    ("1960-03-01,", "1960-03-01", None, False),
    ("bad,5", None, "5.000", True),
    ("1960-05-01,1010.5", "1960-05-01", "1010.500", False),
    ("1960-05-01,1.0005", "1960-05-01", "1.001", False),
    ("1960-02-30,1", None, "1.000", True),
    ("1960-06-01,1,2", "1960-06-01", "1.000", True),
    ("1960-07-01", "1960-07-01", None, True),
])
def test_parse_line(spark, line, obs_date, value, corrupt):
    df = spark.createDataFrame([(line,)], "line string")
    parsed = lines.parse_line(F.col("line"))
    row = df.select(*[c.alias(n) for n, c in parsed.items()]).first()
    assert (str(row.obs_date) if row.obs_date else None) == obs_date
    assert (str(row.value) if row.value is not None else None) == value
    assert (row.corrupt_record is not None) == corrupt


@pytest.mark.parametrize("body,reason,n_rows", [
    (b"DATE,X\n2020-01-01,1\n2020-02-01,.\n", None, 2),
    (b"\xef\xbb\xbfDATE,X\r\n2020-01-01,1\r\n2020-02-01,\r\n", None, 2),
    (b"observation_date,X\n2020-01-01,-1.5", None, 1),
    (b"", "empty", 0),
    (b"\xef\xbb\xbf", "empty", 0),
    (b"DATE,X\n2020-01-01,\xff\n", "not_utf8", 1),
    (b"<html>error</html>", "bad_header", 0),
    (b"date,X\n2020-01-01,1\n", "bad_header", 1),
    (b"DATE,X\n", "no_rows", 0),
    (b"DATE,X\n2020-01-01,1\n\n", "bad_line", 2),
    (b"DATE,X\n2020-01-01,1\r2020-02-01,2\n", "bad_line", 1),
    (b"DATE,X\n2020-01-01,1e3\n", "bad_line", 1),
    (b"DATE,X\n2020-02-01,1\n2020-01-01,2\n", "dates_not_increasing", 2),
    (b"DATE,X\n2020-01-01,1\n2020-01-01,2\n", "dates_not_increasing", 2),
])
def test_validation_rules(spark, body, reason, n_rows):
    df = spark.createDataFrame([(bytearray(body),)], T.StructType([T.StructField("content", T.BinaryType())]))
    df = df.withColumn("_lines", lines.payload_text_lines(F.col("content")))
    r, n = lines.validation_reason(F.col("content"), F.col("_lines"))
    row = df.select(r.alias("reason"), n.alias("n")).first()
    assert (row.reason, row.n) == (reason, n_rows)


def test_split_lines_keeps_lone_cr(spark):
    df = spark.createDataFrame([("a\r\nb\rc\nd\r",)], "t string")
    assert df.select(lines.split_lines(F.col("t")).alias("l")).first().l == ["a", "b\rc", "d\r"]


def test_normalized_content(spark):
    rows = [(bytearray(b"\xef\xbb\xbfa\r\nb\r\n"),), (bytearray(b"a\nb"),), (bytearray(b"a\nb\n\n"),),
            (bytearray(b"a\r\n\xff\n"),)]
    df = spark.createDataFrame(rows, "c binary")
    got = [bytes(r.n) for r in df.select(lines.normalized_content(F.col("c")).alias("n")).collect()]
    assert got == [b"a\nb", b"a\nb", b"a\nb\n", b"a\n\xff"]
