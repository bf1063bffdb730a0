"""Explicit schemas of the service's tables and of the tables this package writes."""

from pyspark.sql import types as T

S, L, I, B, TS, BIN = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType(), T.BinaryType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DATA_SETS = _schema(("dataset_name", S), ("bucket", S), ("dataset_arn", S), ("product_id", S),
                    ("product_name", S), ("region", S), ("created_at", TS))
ASSET_SOURCES = _schema(("source_id", L), ("dataset_name", S), ("asset_name", S), ("bucket", S),
                        ("url", S), ("frequency", S), ("added_at", TS))
SNAPSHOTS = _schema(("fetch_id", L), ("source_id", L), ("dataset_name", S), ("asset_name", S),
                    ("bucket", S), ("url", S), ("fetched_at", TS), ("landed_at", TS), ("attempts", I),
                    ("http_status", I), ("error", S), ("content", BIN))
STORED_OBJECTS = _schema(("object_key", S), ("bucket", S), ("etag", S), ("size", L), ("last_modified", TS))
REVISIONS = _schema(("revision_id", S), ("dataset_name", S), ("revision_arn", S), ("comment", S),
                    ("finalized", B), ("created_at", TS), ("updated_at", TS))
REVISION_ASSETS = _schema(("asset_id", S), ("revision_id", S), ("bucket", S), ("object_key", S),
                          ("etag", S), ("size", L), ("created_at", TS))
IMPORT_JOB_EVENTS = _schema(("event_id", L), ("revision_id", S), ("job_id", S), ("seq", L), ("state", S),
                            ("errors", S), ("observed_at", TS))
PRODUCTS = _schema(("product_id", S), ("entity_identifier", S), ("entity_type", S), ("visibility", S))
CHANGE_SET_RECEIPTS = _schema(("receipt_id", L), ("revision_id", S), ("change_set_id", S),
                              ("change_set_arn", S), ("received_at", TS))

TABLES = {
    "data_sets": DATA_SETS,
    "asset_sources": ASSET_SOURCES,
    "snapshots": SNAPSHOTS,
    "stored_objects": STORED_OBJECTS,
    "revisions": REVISIONS,
    "revision_assets": REVISION_ASSETS,
    "import_job_events": IMPORT_JOB_EVENTS,
    "products": PRODUCTS,
    "change_set_receipts": CHANGE_SET_RECEIPTS,
}
