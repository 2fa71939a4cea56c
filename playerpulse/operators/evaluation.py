"""Classifier evaluation from scored rows with an actual and a predicted class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    return scored.agg(
        F.count("*").alias("test_rows"),
        F.count_if(F.col(actual) == F.col(predicted)).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("test_rows").cast("double")))


def confusion_matrix(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Counts per (actual, predicted) over every pair of labels seen, zero cells included.

    One grouped pass counts the cells; there are at most (number of classes)^2 of them, so
    they are read back and the full label grid, zero cells included, is spelled out from them.
    """
    cells = scored.groupBy(F.col(actual).alias("a"), F.col(predicted).alias("p")).agg(F.count("*").alias("n")).collect()
    found = {(r["a"], r["p"]): r["n"] for r in cells}
    labels = sorted({x for a, p in found for x in (a, p) if x is not None})
    grid = [(a, p, int(found.get((a, p), 0))) for a in labels for p in labels]
    return scored.sparkSession.createDataFrame(grid, "actual int, predicted int, rows long")


def binary_counts(scored: DataFrame, actual: str = "actual", predicted: str = "predicted",
                  positive: int = 1) -> DataFrame:
    a, p = F.col(actual) == positive, F.col(predicted) == positive
    return scored.agg(
        F.count_if(~a & ~p).alias("tn"), F.count_if(~a & p).alias("fp"),
        F.count_if(a & ~p).alias("fn"), F.count_if(a & p).alias("tp"),
    )


def classification_report(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted means.
    An empty denominator gives 0."""
    cm = confusion_matrix(scored, actual, predicted)
    # Everything below works on the small confusion table, never on the scored rows again.
    per_class = (
        cm.groupBy(F.col("actual").alias("label")).agg(
            F.sum("rows").alias("support"),
            F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("rows")).otherwise(0)).alias("tp"),
        ).join(
            cm.groupBy(F.col("predicted").alias("label")).agg(F.sum("rows").alias("predicted_rows")),
            "label", "full",
        )
    )
    zero = F.lit(0.0)
    per_class = per_class.select(
        F.col("label").cast("string").alias("label"),
        F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted_rows").cast("double")), zero).alias("precision"),
        F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support").cast("double")), zero).alias("recall"),
        F.coalesce("support", F.lit(0)).cast("long").alias("support"),
    ).withColumn(
        "f1",
        F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), zero),
    ).select("label", "precision", "recall", "f1", "support")
    totals = cm.agg(
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("rows")).otherwise(0)).alias("correct"),
        F.sum("rows").alias("test_rows"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("test_rows").cast("double")))
    acc = totals.select(
        F.lit("accuracy").alias("label"),
        F.coalesce("accuracy", zero).alias("precision"),
        F.coalesce("accuracy", zero).alias("recall"),
        F.coalesce("accuracy", zero).alias("f1"),
        F.coalesce(F.col("test_rows"), F.lit(0)).cast("long").alias("support"),
    )
    macro = per_class.agg(
        F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), F.sum("support").cast("long").alias("support"),
    )
    weight = F.col("support").cast("double")
    n = F.sum(weight)
    weighted = per_class.agg(
        F.lit("weighted avg").alias("label"),
        F.coalesce(F.try_divide(F.sum(F.col("precision") * weight), n), zero).alias("precision"),
        F.coalesce(F.try_divide(F.sum(F.col("recall") * weight), n), zero).alias("recall"),
        F.coalesce(F.try_divide(F.sum(F.col("f1") * weight), n), zero).alias("f1"),
        F.sum("support").cast("long").alias("support"),
    )
    return per_class.unionByName(acc).unionByName(macro).unionByName(weighted)
