"""Dropping columns by name."""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_columns_matching(df: DataFrame, text: str) -> DataFrame:
    """Remove every column whose name contains ``text``."""
    return df.drop(*[c for c in df.columns if text in c])
