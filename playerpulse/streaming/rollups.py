"""Per-player rollups kept current as a click log streams in.

The rollup is a streaming aggregation on ``user_id``: Spark keeps the running sums and
counts in the checkpoint's state store, and in update mode each micro-batch emits the new
totals of the players it touched. Those rows are appended to the stored table as one part, numbered
after the batch, so a replayed batch is skipped. Readers take each player's newest row. Parts that have
outgrown the table are merged into a snapshot, so that what readers sort grows with the players, not with the batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerpulse.operators import rollups
from playerpulse.sources.store import TableStore
from playerpulse.streaming.common import FILES_PER_BATCH, log_stream, materialise, run_to_end

ROLLUPS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "buy_clicks": rollups.purchase_rollup,
    "game_clicks": rollups.game_rollup,
    "ad_clicks": rollups.ad_rollup,
}


#: Parts are merged once they hold this many times the bytes of the last snapshot.
MOST_GROWTH = 2


def upsert(store: TableStore, table: str, updates: DataFrame, batch_id: int, key: str = "user_id") -> None:
    """Append the new rows of the players in ``updates``; a batch already appended is left alone."""
    updates = materialise(updates)
    store.append(table, updates.withColumn("batch", F.lit(batch_id).cast("long")), batch_id)
    updates.unpersist()
    if store.growth(table) > MOST_GROWTH:
        store.snapshot(table, _newest(store.read_parts(table), key))


def _newest(parts: DataFrame, key: str) -> DataFrame:
    newest = F.max("batch").over(Window.partitionBy(key))
    return parts.withColumn("newest", newest).where("batch = newest").drop("newest")


def newest_rows(store: TableStore, table: str, schema: T.StructType, key: str = "user_id") -> DataFrame:
    """Every player's rows (a repeated registration has several) from the last batch that touched the player."""
    parts = store.read_parts(table)
    return store.spark.createDataFrame([], schema) if parts is None else _newest(parts, key).select(*schema.names)


def stream_rollup(
    spark: SparkSession,
    log: str,
    source_folder: str,
    store: TableStore,
    checkpoint: str,
    table: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Consume every file now in ``source_folder`` and return the stored rollup table."""
    table = table or f"streaming_{log}_rollup"
    agg = ROLLUPS[log](log_stream(spark, source_folder, log, files_per_batch))
    query = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: upsert(store, table, df, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return newest_rows(store, table, agg.schema)
