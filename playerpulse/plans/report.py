"""The study's main figures in one table, labelled for readers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.functions.expressions import format_label
from playerpulse.operators import evaluation
from playerpulse.plans.classifier import scored
from playerpulse.plans.geography import user_geo_distribution
from playerpulse.plans.modelling import build_class_balance, clean
from playerpulse.plans.profile import profile_of
from playerpulse.plans.segments import elbow_frame
from playerpulse.plans.statistics import platform_share
from playerpulse.session import cut


def study_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``section, label, value``: platform shares, hit-rate classes before and after cleaning, the map,
    the classifier's accuracy and confusion matrix, and the clustering cost per number of segments.
    The profile is built and cleaned once for all of them."""
    m = clean(profile_of(spark, data_dir))
    results = cut(scored(m.modelling))

    def figures(df: DataFrame, section: Column, label: Column, value: str) -> DataFrame:
        return df.select(section.alias("section"), label.alias("label"), F.col(value).cast("double").alias("value"))

    stage = F.when(F.col("stage") == "profile", "class before").otherwise("class after")
    side = F.when(F.col("side") == "above", "Hit Rate more than average").otherwise("Hit Rate less than average")
    return reduce(DataFrame.unionByName, [
        figures(platform_share(spark, data_dir), F.lit("platforms"), F.col("platform_type"), "share_pct"),
        figures(build_class_balance(m), stage, side, "share_pct"),
        figures(user_geo_distribution(spark, data_dir), F.lit("map"), format_label("Country : %s", "country"), "share_pct"),
        figures(evaluation.accuracy(results), F.lit("accuracy"), F.lit("Accuracy for Naive Bayes"), "accuracy"),
        figures(evaluation.confusion_matrix(results), F.lit("confusion"), format_label("actual:%d pred:%d", "actual", "predicted"), "rows"),
        figures(elbow_frame(m.modelling), F.lit("elbow"), format_label("k=%d", "k"), "sum_distance"),
    ])
