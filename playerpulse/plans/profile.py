"""Player profiles: one engagement row per player from registrations, sessions, teams and logs.

The profile is the base of every statistic, model and ranking. Its plan has one grouped
shuffle over the three click logs and one over the sessions (``player_activity``), a join to
the team list, and one full outer join with the registrations. The team list is a dimension
table: Spark broadcasts it when its size estimate, or at run time its measured size, is under
the broadcast threshold, and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.functions.expressions import (
    AS_OF_YEAR,
    HIT_RATE_THRESHOLD,
    age_in_years,
    hit_rate,
    ranking_class,
    total_clicks,
)
from playerpulse.operators import rollups
from playerpulse.sources.store import default_store
from playerpulse.sources.tables import GameTables, load_game_tables

PROFILE_COLUMNS = (
    "user_id", "signup_ts", "nick", "twitter", "country", "age", "team_id", "platform_type",
    "strength", "price_sum", "buy_clicks_count", "hit_count", "game_clicks_count",
    "ad_clicks_count", "hit_rate", "ranking_class", "total_clicks",
)
NUMERIC_PROFILE_COLUMNS = (
    "user_id", "age", "team_id", "strength", "price_sum", "buy_clicks_count", "hit_count",
    "game_clicks_count", "ad_clicks_count", "hit_rate", "ranking_class", "total_clicks",
)
METRIC_COLUMNS = (
    "age", "strength", "price_sum", "buy_clicks_count", "hit_count", "game_clicks_count",
    "ad_clicks_count", "hit_rate", "total_clicks",
)


def registrations(users: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Registration rows with the birth date turned into an age; every copy of a row kept."""
    return users.where(F.col("user_id").isNotNull()).select(
        "user_id", "signup_ts", "nick", "twitter", "country",
        age_in_years("dob", as_of_year).alias("age"),
    )


def team_strength(teams: DataFrame) -> DataFrame:
    """Team id and strength; a team exported twice keeps both rows."""
    return teams.where(F.col("team_id").isNotNull()).select("team_id", "strength")


def add_engagement_columns(df: DataFrame, threshold: float = HIT_RATE_THRESHOLD) -> DataFrame:
    rate = hit_rate("hit_count", "game_clicks_count")
    return df.withColumns({
        "hit_rate": rate,
        "ranking_class": ranking_class(rate, threshold),
        "total_clicks": total_clicks("buy_clicks_count", "ad_clicks_count", "game_clicks_count"),
    })


def assemble_profile(
    users: DataFrame,
    activity: DataFrame,
    teams: DataFrame,
    as_of_year: int = AS_OF_YEAR,
    threshold: float = HIT_RATE_THRESHOLD,
) -> DataFrame:
    """Combine registrations, per-player activity and team strength into profile rows.

    ``activity`` has one row per player with the first session's ``team_id`` and
    ``platform_type`` and the log rollups. A player gets one row per combination of
    registration copies and matching team rows (one null row where there are none).
    """
    with_team = activity.join(team_strength(teams), "team_id", "left")
    joined = registrations(users, as_of_year).join(with_team, "user_id", "full")
    return add_engagement_columns(joined, threshold).select(*PROFILE_COLUMNS)


def build_user_profile(
    t: GameTables, as_of_year: int = AS_OF_YEAR, threshold: float = HIT_RATE_THRESHOLD
) -> DataFrame:
    activity = rollups.player_activity(t.user_sessions, t.buy_clicks, t.game_clicks, t.ad_clicks)
    return assemble_profile(t.users, activity, t.teams, as_of_year, threshold)


def build_player_places(t: GameTables) -> DataFrame:
    """``user_id, country, platform_type`` of the profile rows of registered or session players, one row
    for each row they have in the profile. Players known only from click logs have neither a country
    nor a platform, so what depends on these two alone needs no click log."""
    first = rollups.first_session_per_user(t.user_sessions).select("user_id", "team_id", "platform_type")
    with_team = first.join(team_strength(t.teams), "team_id", "left").select("user_id", "platform_type")
    return registrations(t.users).select("user_id", "country").join(with_team, "user_id", "full")


def profile_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile of the tables in ``data_dir``, as a lazy plan."""
    return build_user_profile(load_game_tables(spark, data_dir))


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profile, store it as table ``user_profile`` (replaced whole) and return it."""
    store = default_store(spark, data_dir)
    store.write("user_profile", profile_of(spark, data_dir))
    return store.read("user_profile")


def first_session_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's first recorded session (smallest seq), whose team and platform the profile uses."""
    t = load_game_tables(spark, data_dir)
    return rollups.first_session_per_user(t.user_sessions)


def purchase_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player spend and purchase count from the purchase log."""
    return rollups.purchase_rollup(load_game_tables(spark, data_dir).buy_clicks)


def game_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player hits and game clicks from the game click log."""
    return rollups.game_rollup(load_game_tables(spark, data_dir).game_clicks)


def ad_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player count of advertisement clicks."""
    return rollups.ad_rollup(load_game_tables(spark, data_dir).ad_clicks)


def build_team_user_count(t: GameTables) -> DataFrame:
    """Members per team: registered or session-only players by their first session's team,
    fully joined to the team list so empty teams show 0 and a team listed twice counts
    its members twice.

    Computed from aggregates rather than by joining player rows to team rows: players are
    weighted by their number of registration copies, summed per team, and multiplied by the
    number of times the team is listed. A team holding a third of all players is then one
    partial row per partition, not a hot join key.
    """
    copies = t.users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count("*").alias("copies"))
    first = rollups.first_session_per_user(t.user_sessions).select("user_id", "team_id")
    members = (
        first.where(F.col("team_id").isNotNull())
        .join(copies, "user_id", "left")
        .groupBy("team_id")
        .agg(F.sum(F.coalesce("copies", F.lit(1))).alias("members"))
    )
    listed = team_strength(t.teams).groupBy("team_id").agg(F.count("*").alias("listed"))
    return members.join(listed, "team_id", "full").select(
        "team_id",
        (F.coalesce("members", F.lit(0)) * F.coalesce("listed", F.lit(1))).cast("long").alias("users_count"),
    )


def team_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per team from players' first sessions, empty teams included."""
    return build_team_user_count(load_game_tables(spark, data_dir))


def build_users_only_in_logs(t: GameTables) -> DataFrame:
    """Players seen in sessions or click logs who have no registration, with where they were seen."""
    def ids(df: DataFrame, source: str) -> DataFrame:
        return df.where(F.col("user_id").isNotNull()).select("user_id", F.lit(source).alias("source"))

    seen = (
        ids(t.user_sessions, "sessions").unionByName(ids(t.buy_clicks, "buy"))
        .unionByName(ids(t.game_clicks, "game")).unionByName(ids(t.ad_clicks, "ad"))
        .groupBy("user_id")
        .agg(*[F.max(F.col("source") == s).alias(f"in_{s}") for s in ("sessions", "buy", "game", "ad")])
    )
    registered = t.users.where(F.col("user_id").isNotNull()).select("user_id")
    return seen.join(registered, "user_id", "left_anti")


def users_only_in_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players who play or pay without a registration record, and the logs they appear in."""
    return build_users_only_in_logs(load_game_tables(spark, data_dir))
