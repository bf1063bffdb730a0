"""Reading the fetch log as a stream and running a query until the input is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.schemas import TABLES


def read_stream(spark: SparkSession, path: str, table: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one of the service tables, with its fixed schema."""
    reader = spark.readStream.schema(TABLES[table])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A stream of ``<root>/<table>.parquet``, which may be one file or a folder of part files.

    A file source takes a folder or a pattern, and the last letter in
    brackets makes a pattern that only this table matches.
    """
    return read_stream(spark, f"{root.rstrip('/')}/{table}.parque[t]", table)


def start_to_parquet(stream: DataFrame, output: str, checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    """Start a streaming query into a Parquet sink that ends when all available input is processed.

    The file sink commits each micro-batch exactly once through its log, and
    the checkpoint keeps offsets and operator state, so a query stopped at any
    point resumes where it left off when run again with the same folders.
    """
    return (stream.writeStream.format("parquet").outputMode(output_mode)
            .option("path", output).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def run_to_parquet(stream: DataFrame, output: str, checkpoint: str, output_mode: str = "append") -> None:
    """:func:`start_to_parquet`, waiting for the end."""
    start_to_parquet(stream, output, checkpoint, output_mode).awaitTermination()


def start_foreach_batch(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    """Start a streaming query whose micro-batches are handled by ``handler(batch_df, batch_id)``."""
    return (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run_foreach_batch(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """:func:`start_foreach_batch`, waiting for the end."""
    start_foreach_batch(stream, handler, checkpoint, output_mode).awaitTermination()
