"""Quantiles and interquartile fences.

Exact quantiles interpolate linearly between order statistics (1, 2, 4, 10 give 1.75 and
5.5 for the quartiles). ``exact_quantiles`` computes them as a distributed job that never
holds a group's values in one task: a sketch narrows down where each order statistic lies, and
only the values in that range are counted one by one. ``quantiles`` is the aggregate-expression form: exact through
Spark's ``percentile`` (a map of distinct values per group, for bounded domains) or, with
``approx=True``, ``percentile_approx``, a bounded-memory sketch whose rank error is at most
``n / accuracy``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

APPROX_ACCURACY = 10_000


def quantiles(col: str | Column, probs: list[float], approx: bool = False,
              accuracy: int = APPROX_ACCURACY) -> Column:
    """An aggregate returning an array with one quantile per probability, nulls skipped."""
    c = F.col(col) if isinstance(col, str) else col
    c = c.cast("double")
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    if approx:
        return F.percentile_approx(c, probs_col, accuracy)
    return F.percentile(c, probs_col)


def fences(q1: float | None, q3: float | None, k: float = 1.5) -> tuple[float | None, float | None]:
    """Tukey fences ``q1 - k*IQR`` and ``q3 + k*IQR``; None when a quartile is missing."""
    if q1 is None or q3 is None:
        return None, None
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def fence_columns(q1: Column, q3: Column, k: float = 1.5) -> tuple[Column, Column]:
    iqr = q3 - q1
    return q1 - F.lit(k) * iqr, q3 + F.lit(k) * iqr


def outside(col: str | Column, lower: float | None, upper: float | None) -> Column:
    """True for a value strictly below ``lower`` or strictly above ``upper``."""
    c = F.col(col) if isinstance(col, str) else col
    if lower is None or upper is None:
        return F.lit(False)
    return (c < F.lit(lower)) | (c > F.lit(upper))


def exact_quantiles(df: DataFrame, value: str, probs: list[float], by: list[str] | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per group: rows (by..., p, quantile), nulls skipped.

    A sketch gives, for every wanted rank, a narrow range of values that must hold it. Values
    inside the range are counted one by one, those below it together, and a running count finds
    the order statistics. Groups without a value give no rows.
    """
    keys = list(by or []) or ["_g"]
    v = F.col(value).cast("double")
    base = df.where(v.isNotNull()).select(*(by or [F.lit(0).alias("_g")]), v.alias("_v"))
    margin = 3.0 / APPROX_ACCURACY
    ends = [float(min(max(p + side * margin, 0.0), 1.0)) for p in probs for side in (-1, 1)]
    sketch = base.groupBy(*keys).agg(
        F.count("*").alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", F.array(*map(F.lit, ends)), APPROX_ACCURACY).alias("_ends"))
    # In a small group the margin is less than a few ranks, and all its values are counted.
    small = F.col("_n") * margin < 3
    ranges = F.array(*[
        F.struct(F.lit(float(p)).alias("p"),
                 F.when(small | F.lit(ends[2 * i] == 0.0), F.col("_min")).otherwise(F.col("_ends")[2 * i]).alias("low"),
                 F.when(small | F.lit(ends[2 * i + 1] == 1.0), F.col("_max")).otherwise(F.col("_ends")[2 * i + 1]).alias("high"))
        for i, p in enumerate(probs)])
    wanted = sketch.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_n", ranges.alias("_ranges"))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)])
    spread = base.join(wanted, same).select(*keys, "_n", "_v", F.explode("_ranges").alias("_r")).where("_v <= _r.high")
    counts = spread.groupBy(*keys, "_n", F.col("_r.p").alias("p"), F.when(F.col("_v") >= F.col("_r.low"), F.col("_v")).alias("_v")).agg(
        F.count("*").alias("_w"))
    running = Window.partitionBy(*keys, "p").orderBy(F.asc_nulls_first("_v")).rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.withColumns({"_end": F.sum("_w").over(running), "_k": F.col("p") * (F.col("_n") - 1)})

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_end") - F.col("_w") <= rank) & (rank < F.col("_end")), F.col("_v")))

    picked = placed.groupBy(*keys, "p").agg(
        at(F.floor("_k")).alias("_lo"), at(F.ceil("_k")).alias("_hi"), F.max(F.col("_k") - F.floor("_k")).alias("_part"))
    return picked.select(*(by or []), "p", (F.col("_lo") + F.col("_part") * (F.col("_hi") - F.col("_lo"))).alias("quantile"))


def quantile_columns(quantiles_long: DataFrame, by: list[str], probs: dict[float, str]) -> DataFrame:
    """Turn (by..., p, quantile) rows into one column per probability, named by ``probs``."""
    return quantiles_long.groupBy(*by).agg(
        *[F.max(F.when(F.col("p") == F.lit(float(p)), F.col("quantile"))).alias(name) for p, name in probs.items()]
    )


def quantile_table(df: DataFrame, value: str, probs: dict[float, str], by: list[str] | None = None,
                   approx: bool = False, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One row per group with one column per probability (named by ``probs``): exact through
    ``exact_quantiles``, or approximate through ``percentile_approx``."""
    by = list(by or [])
    if approx:
        q = quantiles(value, list(probs), approx=True, accuracy=accuracy)
        grouped = df.groupBy(*by).agg(q.alias("_q")) if by else df.agg(q.alias("_q"))
        return grouped.select(*by, *[F.col("_q")[i].alias(name) for i, name in enumerate(probs.values())])
    return quantile_columns(exact_quantiles(df, value, list(probs), by), by, probs) if by else \
        exact_quantiles(df, value, list(probs)).agg(
            *[F.max(F.when(F.col("p") == F.lit(float(p)), F.col("quantile"))).alias(name) for p, name in probs.items()]
        )


def quartiles(df: DataFrame, value: str, approx: bool = False) -> tuple[float | None, float | None]:
    """The first and third quartile of a column as two numbers read back to the driver."""
    row = quantile_table(df, value, {0.25: "q1", 0.75: "q3"}, approx=approx).first()
    return (row["q1"], row["q3"]) if row else (None, None)
