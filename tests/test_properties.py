"""Properties over generated inputs: digests equal hashlib, keys follow the naming rule, results
do not depend on partitioning."""

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.rows import snapshot, snapshots_df, table, ts
from tidemark.functions import digests, keys
from tidemark.operators import changes, health

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _multipart(data: bytes, part: int) -> str:
    if not data:
        return hashlib.md5(b"").hexdigest() + "-0"
    parts = [data[i:i + part] for i in range(0, len(data), part)]
    return hashlib.md5(b"".join(hashlib.md5(p).digest() for p in parts)).hexdigest() + f"-{len(parts)}"


@SETTINGS
@given(st.lists(st.binary(max_size=300), min_size=1, max_size=12), st.integers(min_value=1, max_value=64))
def test_digests_equal_hashlib(spark, payloads, part):
    df = spark.createDataFrame([(bytearray(p),) for p in payloads], "c binary")
    got = df.select(digests.md5_hex(F.col("c")).alias("m"), digests.multipart_etag(F.col("c"), part).alias("t")).collect()
    assert [(r.m, r.t) for r in got] == [(hashlib.md5(p).hexdigest(), _multipart(p, part)) for p in payloads]


def _python_key(dataset, asset):
    name = (asset if asset is not None else dataset) + ".csv"
    if "/" in name:
        name = name[name.index("/") + 1:]
    return dataset + "/dataset/" + name.replace(" ", "_").lower()


names = st.text(alphabet=st.sampled_from(list("abcXYZ /_-.éÅ\t")), max_size=12)


@SETTINGS
@given(st.lists(st.tuples(names, st.one_of(st.none(), names)), min_size=1, max_size=15))
def test_keys_follow_naming_rule(spark, pairs):
    df = spark.createDataFrame(pairs, "dataset_name string, asset_name string")
    got = [r.object_key for r in keys.with_object_key(df).collect()]
    assert got == [_python_key(d, a) for d, a in pairs]


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 4), st.sampled_from([b"a", b"b", b"", None]), st.integers(0, 30)),
                min_size=1, max_size=25),
       st.integers(min_value=1, max_value=7))
def test_results_do_not_depend_on_partitioning(spark, fetch_rows, n_parts):
    rows = [snapshot(i + 1, s, c, days=d, dataset=f"d{s % 2}", asset=f"a{s}") for i, (s, c, d) in enumerate(fetch_rows)]
    stored = table(spark, "stored_objects", [("d1/dataset/a1.csv", "b", '"' + hashlib.md5(b"a").hexdigest() + '"', 1, ts())])
    one = snapshots_df(spark, rows).coalesce(1)
    many = snapshots_df(spark, rows + rows[:3]).repartition(n_parts)
    for op in (lambda s: changes.change_summary(s, stored), lambda s: changes.detect_changes(s, stored),
               health.failure_streaks, health.change_cadence):
        assert sorted(map(tuple, op(one).collect())) == sorted(map(tuple, op(many).collect()))
