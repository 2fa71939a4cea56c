"""Team rankings by the total clicks of their players' profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.operators.ranking import global_row_number
from playerpulse.plans.profile import build_team_user_count, profile_of
from playerpulse.sources.tables import load_game_tables

PLACEHOLDER_TEAM = 0


def build_team_click_totals(profile: DataFrame) -> DataFrame:
    """Per team (placeholder team included): profile rows and their summed total clicks.
    A missing total adds nothing; a team whose totals are all missing gets 0."""
    return profile.where(F.col("team_id").isNotNull()).groupBy("team_id").agg(
        F.count("*").alias("profiles"),
        F.coalesce(F.sum("total_clicks"), F.lit(0)).cast("long").alias("total_clicks"),
    )


def rank_teams(totals: DataFrame) -> DataFrame:
    """0-based rank by total clicks descending, ties by team id; the placeholder team is left out.

    The ranking is distributed (range partitions plus per-partition offsets), so it holds
    however many teams there are.
    """
    order = [F.col("total_clicks").desc(), F.col("team_id").asc()]
    ranked = global_row_number(totals.where(F.col("team_id") != PLACEHOLDER_TEAM), order, name="rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "team_id", "total_clicks")


def build_most_active_teams(profile: DataFrame) -> DataFrame:
    return rank_teams(build_team_click_totals(profile))


def team_click_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows and summed total clicks of every team, the placeholder team included."""
    return build_team_click_totals(profile_of(spark, data_dir))


def most_active_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams other than the placeholder team ranked by their players' total clicks."""
    return build_most_active_teams(profile_of(spark, data_dir))


def team_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team: members, total clicks and activity rank in one table."""
    t = load_game_tables(spark, data_dir)
    totals = build_team_click_totals(profile_of(spark, data_dir))
    ranks = rank_teams(totals).select("team_id", "rank")
    members = build_team_user_count(t)
    return (
        members.join(totals.select("team_id", "total_clicks"), "team_id", "full")
        .join(ranks, "team_id", "left")
        .select(
            "team_id",
            F.coalesce("users_count", F.lit(0)).cast("long").alias("members"),
            F.coalesce("total_clicks", F.lit(0)).cast("long").alias("total_clicks"),
            "rank",
        )
    )
