"""Descriptive statistics of the profile and the modelling set: shares, means, summaries,
correlations, box-plot figures and null audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.operators import stats
from playerpulse.plans.modelling import MODELLING_COLUMNS, modelling_frame
from playerpulse.plans.profile import METRIC_COLUMNS, NUMERIC_PROFILE_COLUMNS, build_player_places, profile_of
from playerpulse.sources.schemas import SCHEMAS
from playerpulse.sources.tables import load_game_tables, read_raw

BOX_METRICS = ["buy_clicks_count", "game_clicks_count", "ad_clicks_count", "hit_count"]


def _with_platform(profile: DataFrame) -> DataFrame:
    return profile.where(F.col("platform_type").isNotNull())


def build_platform_share(profile: DataFrame) -> DataFrame:
    grouped = _with_platform(profile).groupBy("platform_type").agg(F.count("*").alias("profiles"))
    return stats.with_share(grouped, "profiles")


def platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of player profiles per platform text as stored."""
    return build_platform_share(build_player_places(load_game_tables(spark, data_dir)))


def platform_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each engagement metric per platform, nulls skipped."""
    profile = profile_of(spark, data_dir)
    return _with_platform(profile).groupBy("platform_type").agg(
        *[F.avg(F.col(c).cast("double")).alias(c) for c in METRIC_COLUMNS]
    )


def platform_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per platform: players, their share, mean hit rate, mean total clicks and the share in class 1."""
    grouped = _with_platform(profile_of(spark, data_dir)).groupBy("platform_type").agg(
        F.count("*").alias("profiles"),
        F.avg("hit_rate").alias("mean_hit_rate"),
        F.avg(F.col("total_clicks").cast("double")).alias("mean_total_clicks"),
        F.avg((F.col("ranking_class") == 1).cast("double")).alias("share_class1"),
    )
    return stats.with_share(grouped, "profiles").select(
        "platform_type", "profiles", "share_pct", "mean_hit_rate", "mean_total_clicks", "share_class1"
    )


def describe_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the profile metrics (ids and the class left out)."""
    return stats.describe(profile_of(spark, data_dir), list(METRIC_COLUMNS))


def approx_describe_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``describe_profile`` with quartiles from a bounded-memory sketch."""
    return stats.describe(profile_of(spark, data_dir), list(METRIC_COLUMNS), approx=True)


def describe_modelling_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every modelling column but the player id."""
    return stats.describe(modelling_frame(spark, data_dir), [c for c in MODELLING_COLUMNS if c != "user_id"])


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the twelve numeric profile columns."""
    return stats.correlations(profile_of(spark, data_dir), list(NUMERIC_PROFILE_COLUMNS))


def platform_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of purchase, game, ad and hit counts per platform."""
    return stats.box_stats(_with_platform(profile_of(spark, data_dir)), "platform_type", BOX_METRICS)


def approx_platform_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``platform_box_stats`` with quartiles from a bounded-memory sketch."""
    return stats.box_stats(_with_platform(profile_of(spark, data_dir)), "platform_type", BOX_METRICS, approx=True)


def profile_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per profile column."""
    return stats.null_audit(profile_of(spark, data_dir))


def raw_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, missing and blank values of every column of every raw input, as stored."""
    return reduce(DataFrame.unionByName, [stats.raw_audit(read_raw(spark, data_dir, t), t) for t in SCHEMAS])
