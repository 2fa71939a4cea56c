"""Integer codes for text categories, in Unicode code-point order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.operators.ranking import global_row_number


def category_codes(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (column_name, value): the 0-based position of the value among the
    column's distinct values in code-point order (Spark compares strings by UTF-8 bytes,
    which orders like code points; case and white space matter).

    The distinct values are numbered across all columns in one distributed ranking; a column's
    first number is then taken off.
    """
    values = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")).distinct()
         for c in columns],
    )
    order = [F.col("column_name").asc(), F.asc_nulls_first("value")]
    numbered = global_row_number(values, order, name="place")
    first = numbered.groupBy("column_name").agg(F.min("place").alias("first"))
    return numbered.join(first, "column_name").select(
        "column_name", "value", (F.col("place") - F.col("first")).cast("int").alias("code")
    )


def apply_codes(df: DataFrame, codes: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add one code column per ``{source_column: code_column}`` by joining the code table, which
    adaptive execution broadcasts when its measured size allows."""
    out = df
    for source, target in columns.items():
        lookup = codes.where(F.col("column_name") == source).select(
            F.col("value").alias(source), F.col("code").alias(target)
        )
        out = out.join(lookup, source, "left")
    return out
