"""The class threshold derived from players' average hit rate, kept current as game clicks stream in.

Every micro-batch updates the stored rollup of the players it touched and then derives the threshold
from the whole rollup, so each player weighs the same however many clicks they made. Both tables carry
the batch number: a batch replayed after a stop finds them written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.functions.expressions import HIT_RATE_THRESHOLD, hit_rate
from playerpulse.operators.rollups import game_rollup
from playerpulse.sources.store import TableStore
from playerpulse.streaming.common import FILES_PER_BATCH, log_stream, run_to_end
from playerpulse.streaming.rollups import newest_rows, upsert

ROLLUP, THRESHOLD = "streaming_hit_rates", "streaming_hit_rate_threshold"
#: A rate this close to the mean counts as equal to it.
MARGIN = 1e-9

#: The same figures from the complete log, for DuckDB over a view ``game_clicks``.
THRESHOLD_SQL = f"""
WITH rates AS (
    SELECT coalesce(sum(is_hit), 0) / nullif(count(click_id), 0) AS rate FROM game_clicks WHERE user_id IS NOT NULL GROUP BY user_id
), mean AS (SELECT avg(rate) AS threshold FROM rates)
SELECT count(rate) AS players, any_value(threshold) AS threshold,
    count(*) FILTER (rate > threshold + {MARGIN}) AS above_derived, count(*) FILTER (rate > {HIT_RATE_THRESHOLD}) AS above_fixed
FROM rates, mean
"""


def derive_threshold(rollup: DataFrame) -> DataFrame:
    """One row: ``players`` with a hit rate, their mean rate as ``threshold``, and how many lie above it and
    above the fixed threshold."""
    rates = rollup.select(hit_rate("hit_count", "game_clicks_count").alias("rate"))
    mean = F.lit(rates.agg(F.avg("rate")).first()[0]).cast("double")
    return rates.agg(
        F.count("rate").alias("players"), mean.alias("threshold"),
        F.count_if(F.col("rate") > mean + MARGIN).alias("above_derived"), F.count_if(F.col("rate") > HIT_RATE_THRESHOLD).alias("above_fixed"))


def stream_hit_rate_threshold(spark: SparkSession, source_folder: str, store: TableStore, checkpoint: str,
                              files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Consume every file now in ``source_folder`` and return the stored threshold."""
    rollup = game_rollup(log_stream(spark, source_folder, "game_clicks", files_per_batch))

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert(store, ROLLUP, batch, batch_id)
        if batch_id + 1 not in store.versions(THRESHOLD):
            store.write(THRESHOLD, derive_threshold(newest_rows(store, ROLLUP, rollup.schema)), batch_id + 1)

    query = (
        rollup.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return store.read(THRESHOLD) if store.exists(THRESHOLD) else derive_threshold(spark.createDataFrame([], rollup.schema))
