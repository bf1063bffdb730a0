"""tidemark: ingest, fingerprint and publish versioned dataset revisions on Spark.

The package turns a log of fetched source payloads into published dataset
revisions: it names every asset's storage key, fingerprints payloads the way an
object store tags them, detects what changed since the last finalized revision,
writes only changed payloads and commits a complete revision per affected
dataset, in batch or with Structured Streaming. It also reads the published
date/value series as typed tables and reports on settings validity, fetch
health, import progress and publishing outcomes.

Every operator is a function from DataFrames to a DataFrame; nothing is
collected to the driver.
"""

__version__ = "0.1.0"
