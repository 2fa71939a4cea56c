"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playerpulse.sources.schemas import SCHEMAS

FILES_PER_BATCH = 1


def log_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A log read as a stream of Parquet files with its declared schema, a few files per batch.

    The file source takes files in modification-time order, which is the export order.
    """
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input, surfacing a failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def materialise(batch: DataFrame) -> DataFrame:
    """Cache a micro-batch and run it exactly once.

    Running it commits the stateful operators' state for the batch, also when the sink then
    finds the batch already written (a replay) and skips it; later uses read the cache.
    """
    cached = batch.persist()
    cached.count()
    return cached
