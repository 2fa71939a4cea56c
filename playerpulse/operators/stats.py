"""Descriptive statistics as grouped aggregates.

Wide-to-long reshaping (``unpivot``) turns "one statistic per column" into "one group per
column", so each column's final aggregate runs in its own task instead of all of them in a
single one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerpulse.functions.expressions import is_blank
from playerpulse.operators import quantiles as Q
from playerpulse.session import cut


def long_values(df: DataFrame, columns: list[str], ids: list[str] | None = None,
                name: str = "column_name") -> DataFrame:
    """(ids..., column_name, value) with every listed column cast to double."""
    ids = ids or []
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(ids, columns, name, "value")


def _name_grid(spark: SparkSession, names: list[str], column: str = "column_name") -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], T.StructType([T.StructField(column, T.StringType())]))


def describe(df: DataFrame, columns: list[str], approx: bool = False) -> DataFrame:
    """Per column: count, mean, sample standard deviation, min, quartiles and max, nulls
    skipped. Every listed column gets a row, with nulls where it has no values."""
    values = long_values(df, columns)
    moments = values.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quarts = Q.quantile_table(values, "value", {0.25: "q25", 0.5: "median", 0.75: "q75"}, ["column_name"], approx)
    grid = _name_grid(df.sparkSession, columns)
    # One row per described column on every side of these joins.
    return grid.join(F.broadcast(moments), "column_name", "left").join(
        F.broadcast(quarts), "column_name", "left"
    ).select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        "mean", "stddev", "min", "q25", "median", "q75", "max",
    )


def pair_moments(columns: list[str]):
    """For ``mapInArrow`` over ``columns``: one row per pair of columns and batch, over the rows where both are present,
    with their number, means and central co-moments."""
    one, other = np.triu_indices(len(columns))

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
            held = ~np.isnan(values)
            # Sums about each column's mean in the batch keep large ids and small rates exact.
            centre = np.where(held.any(axis=0), np.nansum(values, axis=0) / np.maximum(held.sum(axis=0), 1), 0.0)
            values, held = np.where(held, values - centre, 0.0), held.astype(float)
            n, s, q, p = held.T @ held, values.T @ held, (values * values).T @ held, values.T @ values
            n, sx, sy = n[one, other], s[one, other], s[other, one]
            many = np.maximum(n, 1)
            figures = [n, centre[one] + sx / many, centre[other] + sy / many, q[one, other] - sx * sx / many, q[other, one] - sy * sy / many, p[one, other] - sx * sy / many]
            yield pa.RecordBatch.from_arrays([pa.array([columns[i] for i in one]), pa.array([columns[i] for i in other]), *map(pa.array, figures)],
                                             ["a", "b", "n", "mx", "my", "xx", "yy", "xy"])

    return moments


def correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, each pair over the rows where
    both are present; null with fewer than two such rows or a constant column.

    Every batch of rows is reduced in place to the co-moments of all pairs by matrix products. What
    is then merged is a row per pair and batch, by the usual rule: central moments add up, plus those of the batch means.
    """
    parts = df.select(*(F.col(c).cast("double").alias(c) for c in columns)).mapInArrow(
        pair_moments(columns), "a string, b string, n double, mx double, my double, xx double, yy double, xy double").where("n > 0")
    pair = Window.partitionBy("a", "b")
    dx, dy = (F.col(c) - F.sum(F.col("n") * F.col(c)).over(pair) / F.sum("n").over(pair) for c in ("mx", "my"))
    n = F.col("n")
    moments = parts.withColumns({"dx": dx, "dy": dy}).groupBy("a", "b").agg(
        F.sum(F.col("xx") + n * F.col("dx") * F.col("dx")).alias("sxx"), F.sum(F.col("yy") + n * F.col("dy") * F.col("dy")).alias("syy"),
        F.sum(F.col("xy") + n * F.col("dx") * F.col("dy")).alias("sxy"))
    corr = F.when(
        (F.col("sxx") > 0) & (F.col("syy") > 0),
        F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(
            F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))))
        ),
    )
    upper = moments.select(F.col("a").alias("column_a"), F.col("b").alias("column_b"), corr.alias("corr"))
    lower = upper.where(F.col("column_a") != F.col("column_b")).select(
        F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b"), "corr"
    )
    grid = df.sparkSession.createDataFrame(
        [(a, b) for a in columns for b in columns], "column_a string, column_b string"
    )
    return grid.join(upper.unionByName(lower), ["column_a", "column_b"], "left")


def box_stats(df: DataFrame, group: str, metrics: list[str], approx: bool = False) -> DataFrame:
    """Box-plot figures per group and metric: n, quartiles and whiskers.

    The lower whisker is the smallest value not below ``q1 - 1.5 IQR`` (or q1 if smaller),
    the upper the largest value not above ``q3 + 1.5 IQR`` (or q3 if larger). Quartiles
    come from one grouped pass; the fences then join the values for a second pass of conditional
    minimum and maximum. The few columns needed are stored once, so ``df`` is computed a single time.
    """
    df = cut(df.select(group, *metrics))
    values = long_values(df, metrics, ids=[group], name="metric")
    sizes = values.groupBy(group, "metric").agg(F.count("value").alias("n"))
    quarts = Q.quantile_table(values, "value", {0.25: "q1", 0.5: "median", 0.75: "q3"}, [group, "metric"], approx)
    quart = sizes.join(quarts, [group, "metric"], "left").select(group, "metric", "n", "q1", "median", "q3")
    lo, hi = Q.fence_columns(F.col("q1"), F.col("q3"))
    quart = quart.withColumns({"lo": lo, "hi": hi})
    whiskers = values.join(quart.select(group, "metric", "lo", "hi"), [group, "metric"]).groupBy(
        group, "metric"
    ).agg(
        F.min(F.when(F.col("value") >= F.col("lo"), F.col("value"))).alias("low"),
        F.max(F.when(F.col("value") <= F.col("hi"), F.col("value"))).alias("high"),
    )
    return quart.join(whiskers, [group, "metric"], "left").select(
        group, "metric", "n", "q1", "median", "q3",
        F.least("low", "q1").alias("lower_whisker"),
        F.greatest("high", "q3").alias("upper_whisker"),
    )


def null_audit(df: DataFrame) -> DataFrame:
    """Per column: how many rows are null and whether any is."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(df.columns)]
    return counts.select(F.explode(F.array(*cells)).alias("cell")).select(
        "cell.column_name", "cell.nulls", (F.col("cell.nulls") > 0).alias("has_nulls")
    )


def raw_audit(df: DataFrame, table: str) -> DataFrame:
    """Per column of a raw table: rows, nulls, and blank (empty or white-space) texts."""
    aggs = [F.count("*").alias("rows")]
    cells = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(is_blank(c)).alias(f"b{i}"))
            blanks = F.col(f"b{i}")
        else:
            blanks = F.lit(0).cast("long")
        cells.append(F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("nulls"), blanks.alias("blanks")))
    return df.agg(*aggs).select(F.lit(table).alias("table_name"), "rows", F.explode(F.array(*cells)).alias("cell")).select(
        "table_name", "cell.column_name", "rows", "cell.nulls", "cell.blanks"
    )


def with_share(grouped: DataFrame, count_col: str, share_col: str = "share_pct") -> DataFrame:
    """Add each group's percentage of the total. ``grouped`` holds one row per group (an
    aggregate result), so the total is a window over that small table."""
    total = F.sum(count_col).over(Window.partitionBy())
    return grouped.withColumn(share_col, F.try_divide(F.col(count_col) * F.lit(100.0), total.cast("double")))
