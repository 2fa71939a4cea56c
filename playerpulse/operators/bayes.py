"""Gaussian naive Bayes as grouped aggregates.

Fitting is one aggregate pass with a roll-up over the label: per class the row count, mean
and population variance of each feature, and over all rows the population variance of each
feature (whose largest value, times 1e-9, is added to every variance for stability). The
fitted parameters are a few numbers per class and feature; scoring turns them into literal
column expressions, so prediction is a projection that stays inside generated code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VAR_SMOOTHING = 1e-9

PARAMS_SCHEMA = T.StructType([
    T.StructField("label", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("prior", T.DoubleType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("variance", T.DoubleType()),
])


@dataclass(frozen=True)
class GaussianNB:
    features: tuple[str, ...]
    labels: tuple[int, ...]
    priors: dict[int, float]
    means: dict[tuple[int, str], float]
    variances: dict[tuple[int, str], float]

    def params(self, spark: SparkSession) -> DataFrame:
        rows = [
            (c, f, self.priors[c], self.means[(c, f)], self.variances[(c, f)])
            for c in self.labels for f in self.features
        ]
        return spark.createDataFrame(rows, PARAMS_SCHEMA)

    def log_joint(self, label: int) -> Column:
        total = F.lit(math.log(self.priors[label]))
        for f in self.features:
            var = self.variances[(label, f)]
            diff = F.col(f).cast("double") - F.lit(self.means[(label, f)])
            total = total + F.lit(-0.5 * math.log(2.0 * math.pi * var)) - diff * diff / F.lit(2.0 * var)
        return total

    def predict(self) -> Column:
        """The class with the largest log prior plus log likelihood; ties go to the smaller class."""
        scored = [F.struct(self.log_joint(c).alias("lp"), F.lit(-c).alias("neg")) for c in self.labels]
        best = scored[0] if len(scored) == 1 else F.greatest(*scored)
        return (-best.getField("neg")).cast("int")


def fit(df: DataFrame, features: list[str], label: str) -> GaussianNB:
    aggs = [F.count("*").alias("_n")]
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.var_pop(x).alias(f"v{i}")]
    rows = df.rollup(label).agg(F.grouping(label).alias("_all"), *aggs).collect()
    overall = [r for r in rows if r["_all"] == 1]
    classes = sorted((r for r in rows if r["_all"] == 0 and r[label] is not None), key=lambda r: r[label])
    if not classes or not overall:
        raise ValueError("naive Bayes needs at least one labelled training row")
    total = overall[0]["_n"]
    # With every feature constant there is no variance to scale by, and the classes differ by their priors alone.
    epsilon = VAR_SMOOTHING * (max((overall[0][f"v{i}"] or 0.0) for i in range(len(features))) or 1.0)
    labels = tuple(int(r[label]) for r in classes)
    priors = {int(r[label]): r["_n"] / total for r in classes}
    means = {(int(r[label]), f): r[f"m{i}"] for r in classes for i, f in enumerate(features)}
    variances = {(int(r[label]), f): r[f"v{i}"] + epsilon for r in classes for i, f in enumerate(features)}
    return GaussianNB(tuple(features), labels, priors, means, variances)
