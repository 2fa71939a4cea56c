"""Dense 0-based row numbers in a global order, without moving all rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.session import cut

ROW_BITS = 33  # monotonically_increasing_id keeps the row's position in its lowest 33 bits


def global_row_number(df: DataFrame, order: list[Column], partitions: int | None = None,
                      name: str = "row_number") -> DataFrame:
    """Add ``name``: the row's 0-based position in ``order`` over the whole frame.

    Rows are range-partitioned on the order (Spark samples the boundaries, so partitions are
    even; adaptive execution may merge neighbouring ones, which keeps the order) and sorted
    within each partition; a row's position inside its partition is read from
    ``monotonically_increasing_id``, and each partition's offset from the sizes of the
    partitions before it (one small row per partition). The placed rows are stored once, so both
    uses see the same partitions. The order must be total, for
    example by ending with a unique key, for the numbering to be the same on every run.
    """
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    placed = cut(
        ranged
        .sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_id"), ROW_BITS))
        .withColumn("_pos", F.col("_id") - F.shiftleft(F.col("_part"), ROW_BITS))
    )
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_size"))
    # One row per partition, so this ordered window stays tiny.
    offsets = sizes.select(
        "_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset")
    )
    return placed.join(F.broadcast(offsets), "_part").withColumn(
        name, F.col("_offset") + F.col("_pos")
    ).drop("_id", "_part", "_pos", "_offset")
