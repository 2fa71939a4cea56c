"""Shards of near-equal size through fixed virtual slots.

Every record hashes into one of a fixed number of slots. The bytes of each slot are summed, and a
small versioned map says which shard holds which slot. Rebalancing edits that map: only slots whose
move evens the load out change shards, and no record is ever hashed anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playerpulse.session import cut

from playerpulse.sources.store import TableStore, default_store

SLOTS = 4096
MAP = "slot_map"
#: How far above the average, as a share, a shard may stay when the map is edited.
SLACK = 0.01


def slot_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def edited_map(loads: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """``slot, shard, bytes`` for the slot ``loads (slot, bytes)``.

    Slots are visited by falling size. One without a shard goes to the lightest shard; one that has a
    shard in ``current (slot, shard)`` moves there only from a shard clearly above the average, and only if that
    leaves the two shards closer together.
    The fold runs over the fixed number of slots, whatever the size of the data.
    """
    every = loads.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot")).join(loads, "slot", "left")
    if current is None:
        every = every.withColumn("shard", F.lit(None).cast("int"))
    else:
        every = every.join(current.where(F.col("shard") < shards).select("slot", "shard"), "slot", "left")
    slots = every.agg(F.array_sort(F.collect_list(F.struct(
        (-F.coalesce("bytes", F.lit(0))).cast("long").alias("order"), "slot", F.coalesce("shard", F.lit(-1)).alias("shard")))).alias("slots"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("total"))
    sums = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda k: F.aggregate(
        F.filter("slots", lambda s: s["shard"] == k), F.lit(0).cast("long"), lambda total, s: total - s["order"]))

    def step(state: Column, s: Column) -> Column:
        held = state["sums"]
        lightest = (F.array_position(held, F.array_min(held)) - 1).cast("int")
        own = F.get(held, s["shard"])
        stays = (s["shard"] >= 0) & ((own <= F.array_min(held) - s["order"]) | (own * shards <= F.col("total") * (1 + SLACK)))
        shard = F.when(stays, s["shard"]).otherwise(lightest)
        moved = F.transform(held, lambda total, k: total - F.when((k == shard) & ~stays, s["order"]).otherwise(0)
                            + F.when((k == s["shard"]) & ~stays, s["order"]).otherwise(0))
        return F.struct(moved.alias("sums"), F.concat(state["made"], F.array(shard)).alias("made"))

    start = F.struct(sums.alias("sums"), F.array().cast("array<int>").alias("made"))
    made = slots.select("slots", F.aggregate("slots", start, step, lambda state: state["made"]).alias("made"))
    return made.select(F.explode(F.arrays_zip("slots", "made")).alias("x")).select(
        F.col("x.slots.slot").alias("slot"), F.col("x.made").alias("shard"), (-F.col("x.slots.order")).alias("bytes"))


def shard_records(records: DataFrame, shards: int, store: TableStore) -> DataFrame:
    """``records (key, size, ...)`` with ``virtual_slot``, ``shard`` and ``slot``, the record's place in its
    shard, gapless from 0. The slot map in ``store`` is edited for today's loads and stored as a new version.

    A null key has a slot like any other. Repeated rows get places of their own. A table without rows
    gives an empty result and a map of empty slots.
    """
    records = cut(records.withColumn("virtual_slot", slot_of(F.col("key"))))
    loads = records.groupBy(F.col("virtual_slot").alias("slot")).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    current = store.read(MAP) if store.exists(MAP) else None
    store.write(MAP, edited_map(loads.select("slot", "bytes"), shards, current).coalesce(1))
    placed = store.read(MAP).select("slot", "shard").join(loads.select("slot", "rows"), "slot")
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select(F.col("slot").alias("virtual_slot"), "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("virtual_slot").orderBy(*(c for c in records.columns if c != "virtual_slot"))
    numbered = records.withColumn("place", F.row_number().over(within))
    return numbered.join(placed, "virtual_slot").withColumn("slot", (F.col("before") + F.col("place") - 1).cast("long")).drop("before", "place")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """``documents`` in eight shards of near-equal bytes: per document its size, checksum, shard and place."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        F.col("doc_id").cast("long").alias("key"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_records(docs, shards, default_store(spark, data_dir, "shards")).select(
        F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
