"""Helpers to run streaming queries to completion and to write micro-batches idempotently."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"


def run_until_caught_up(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish; surface its failure as an exception."""
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish within {timeout_s} s")
    error = query.exception()
    if error is not None:
        raise error


def to_parquet(stream: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = (),
               processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start a Parquet file sink (exactly once through its own commit log) with a checkpoint."""
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def for_each_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                   output_mode: str = "append", processing_time: str | None = None) -> StreamingQuery:
    """Start a ``foreachBatch`` query with a checkpoint."""
    writer = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
              .outputMode(output_mode))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch under ``batch_id=<n>``, replacing whatever an earlier try left there.

    Dynamic partition overwrite scoped to the batch's own folder makes a retried or replayed batch
    add nothing the second time.
    """
    out = df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN, *partition_by).parquet(path))


def read_batches(spark, path: str, schema=None) -> DataFrame:
    """Rows written by :func:`write_batch`, without the batch column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path).drop(BATCH_COLUMN)
