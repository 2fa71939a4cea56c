"""Seeded, exact-size row selection that does not depend on partitioning or row order.

Rows are ordered by a seeded 64-bit hash of their key, and rows sharing a key by a hash of
their whole content, and the first ``count`` are selected. Copies of a row are identical, so
which copy is taken never shows. The global ranking is done without
a global sort: the hash's top 12 bits cut the rows into 4,096 ordered buckets, the bucket
sizes (a 4,096-row table) give each bucket's starting offset, and rows are ranked only
within their bucket. Buckets are uniform in size, so no task receives a hot range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 12


def seeded_hash(seed: int, key_cols: list[str]) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in key_cols])


def first_by_hash(
    df: DataFrame,
    count: int | None,
    seed: int,
    key_cols: list[str],
    fraction: float | None = None,
    inexact: tuple[str, ...] = ("price_sum",),
) -> DataFrame:
    """Add ``selected``: true for exactly ``count`` rows (or ``ceil(fraction * n)``).

    ``_rank`` is the row's 1-based position in seeded-hash order. Columns named in ``inexact`` are
    floating-point sums, whose last digits depend on partitioning; they do not order a key's rows.
    """
    content = F.xxhash64(*[F.col(c) for c in df.columns if c not in inexact])
    hashed = df.withColumns({"_h": seeded_hash(seed, key_cols), "_content": content}).withColumn(
        "_bucket", F.shiftright(F.col("_h"), 64 - BUCKET_BITS)
    )
    sizes = hashed.groupBy("_bucket").agg(F.count("*").alias("_size"))
    # At most 4,096 rows, so one ordered window over them is cheap.
    ordered = Window.orderBy("_bucket")
    offsets = sizes.select(
        "_bucket",
        (F.sum("_size").over(ordered) - F.col("_size")).alias("_start"),
        F.sum("_size").over(Window.partitionBy()).alias("_n"),
    )
    if fraction is not None:
        target = F.ceil(F.col("_n") * F.lit(float(fraction)))
    else:
        target = F.lit(int(count))
    within = Window.partitionBy("_bucket").orderBy("_h", *key_cols, "_content")
    ranked = hashed.join(F.broadcast(offsets), "_bucket").withColumn(
        "_rank", F.col("_start") + F.row_number().over(within)
    )
    return ranked.withColumn("selected", F.col("_rank") <= target).drop(
        "_h", "_content", "_bucket", "_start", "_n"
    )
