"""Engagement over time: daily activity, weekly retention, play sessions, and the advertisement
seen before each purchase.

Days and weeks are those of UTC, whatever the session's time zone. A click sent twice has one id and
counts once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playerpulse.sources.tables import GameTables, load_game_tables

SECONDS_PER_DAY = 86_400
#: 1970-01-01 was a Thursday, three days after a Monday.
DAYS_TO_MONDAY = 3


def utc_day(ts: str) -> Column:
    """Days since 1970-01-01 of a timestamp column."""
    return F.floor(F.unix_seconds(F.col(ts)) / SECONDS_PER_DAY).cast("int")


def seconds_between(start: str, end: str) -> Column:
    """Whole seconds from one timestamp column to another, rounded down."""
    return F.floor((F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / 1_000_000).cast("long")


def distinct_clicks(t: GameTables, keep: dict[str, str]) -> DataFrame:
    """Every click of the three logs once: ``log``, ``id``, ``ts``, ``is_hit``, ``price`` and the ``keep`` columns
    (name to type) that all logs have."""
    logs = [("game", t.game_clicks, "click_id", "click_ts"), ("buy", t.buy_clicks, "tx_id", "buy_ts"), ("ad", t.ad_clicks, "tx_id", "ad_ts")]

    def own(df: DataFrame, name: str, kind: str) -> Column:
        return (F.col(name) if name in df.columns else F.lit(None)).cast(kind).alias(name)

    parts = [df.select(F.lit(name).alias("log"), F.col(key).alias("id"), F.col(ts).alias("ts"), own(df, "is_hit", "int"),
                       own(df, "price", "double"), *(own(df, c, kind) for c, kind in keep.items())) for name, df, key, ts in logs]
    return reduce(DataFrame.unionByName, parts).dropDuplicates(["log", "id"])


def build_daily_activity(t: GameTables) -> DataFrame:
    """Player days and click days are aggregated apart and meet as a few rows per day. Days without
    events are filled in from the gap to the next day."""
    events = [(t.user_sessions, "session_ts"), (t.game_clicks, "click_ts"), (t.buy_clicks, "buy_ts"), (t.ad_clicks, "ad_ts")]
    seen = reduce(DataFrame.unionByName, [df.select("user_id", utc_day(ts).alias("day")) for df, ts in events]).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    known = F.col("user_id").isNotNull()
    players = seen.withColumn("first", first).groupBy("day").agg(
        F.count("user_id").alias("active_players"), F.count_if(known & (F.col("day") == F.col("first"))).alias("new_players"))
    clicks = distinct_clicks(t, {}).groupBy(utc_day("ts").alias("day")).agg(
        *(F.count_if(F.col("log") == log).alias(name) for log, name in (("game", "game_clicks"), ("ad", "ad_clicks"), ("buy", "purchases"))),
        F.sum("price").alias("revenue"))
    daily = players.join(clicks, "day", "left")
    until = F.coalesce(F.lead("day").over(Window.orderBy("day")) - 1, F.col("day"))
    filled = daily.withColumn("until", until).withColumn("on", F.explode(F.sequence("day", "until")))

    def value(name: str, zero: Column) -> Column:
        return F.when(F.col("on") == F.col("day"), F.coalesce(name, zero)).otherwise(zero).alias(name)

    counts = ("active_players", "new_players", "game_clicks", "ad_clicks", "purchases")
    return filled.select(F.date_from_unix_date("on").alias("day"), *(value(c, F.lit(0).cast("long")) for c in counts), value("revenue", F.lit(0.0)))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and new players, clicks, purchases and revenue of every day, days without events included."""
    return build_daily_activity(load_game_tables(spark, data_dir))


def build_weekly_retention(sessions: DataFrame) -> DataFrame:
    """Player weeks are reduced to one row per starting week, which then unfolds into the weeks since."""
    week = F.floor((utc_day("session_ts") + DAYS_TO_MONDAY) / 7).cast("int")
    seen = sessions.where("session_ts is not null").select("user_id", week.alias("week")).distinct()
    start = F.when(F.col("user_id").isNotNull(), F.min("week").over(Window.partitionBy("user_id")))
    counts = seen.withColumn("start", start).groupBy("start", "week").agg(F.count("*").alias("players"))
    cohorts = counts.groupBy("start").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "players"))).alias("players"), F.max("week").alias("latest"))
    latest = F.max("latest").over(Window.partitionBy())
    unfolded = cohorts.withColumn("latest", latest).where("start is not null").select(
        "start", "players", F.explode(F.sequence(F.lit(0), F.col("latest") - F.col("start"))).alias("weeks_since"))
    size = F.try_element_at("players", F.col("start"))
    active = F.coalesce(F.try_element_at("players", F.col("start") + F.col("weeks_since")), F.lit(0).cast("long"))
    return unfolded.select(
        F.date_from_unix_date(F.col("start") * 7 - DAYS_TO_MONDAY).alias("cohort_week"), "weeks_since",
        size.alias("cohort_players"), active.alias("active_players"), (active / size).alias("retention"))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the players who started in each week, how many were active in each week after."""
    return build_weekly_retention(load_game_tables(spark, data_dir).user_sessions)


def build_play_sessions(t: GameTables) -> DataFrame:
    first = F.min(F.struct("seq", "user_id", "team_id", "platform_type")).alias("first")
    sessions = t.user_sessions.where("user_session_id is not null").groupBy("user_session_id").agg(
        first, F.min(F.when(F.col("session_type") == "start", F.col("session_ts"))).alias("started_at"),
        F.max(F.when(F.col("session_type") == "end", F.col("session_ts"))).alias("ended_at"))
    clicks = distinct_clicks(t, {"user_session_id": "long"}).groupBy("user_session_id").agg(
        F.count_if(F.col("log") == "game").alias("game_clicks"), F.sum("is_hit").alias("hits"), F.count_if(F.col("log") == "ad").alias("ad_clicks"),
        F.count_if(F.col("log") == "buy").alias("purchases"), F.sum("price").alias("revenue"))
    counts = (F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("game_clicks", "hits", "ad_clicks", "purchases"))
    return sessions.join(clicks, "user_session_id", "left").select(
        "user_session_id", "first.user_id", "first.team_id", "first.platform_type", "started_at", "ended_at",
        seconds_between("started_at", "ended_at").alias("duration_seconds"), *counts, F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per play session with its length, clicks, hits and spend."""
    return build_play_sessions(load_game_tables(spark, data_dir))


def carried_forward(events: DataFrame, value: str) -> DataFrame:
    """``events (user_id, ts, ...)`` in which ``value`` is the player's greatest so far, that of the same moment included.

    Events are sorted within a player's hour, so that a player with very many of them is spread over many
    tasks. The value of earlier hours is handed on through one row per player and hour. Values must grow with time."""
    hourly = events.where("user_id is not null").withColumn("hour", F.floor(F.unix_seconds("ts") / 3600))
    own = F.max(value).over(Window.partitionBy("user_id", "hour").orderBy(F.unix_micros("ts")).rangeBetween(Window.unboundedPreceding, 0))
    before = F.max("latest").over(Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    earlier = hourly.groupBy("user_id", "hour").agg(F.max(value).alias("latest")).select("user_id", "hour", before.alias("earlier"))
    return hourly.withColumn(value, own).join(earlier, ["user_id", "hour"]).withColumn(value, F.coalesce(value, "earlier")).drop("hour", "earlier")


def build_team_history(user_sessions: DataFrame, game_clicks: DataFrame) -> DataFrame:
    """A player's session starts become stints; every click then looks up the latest stint begun by its time."""
    ordered = Window.partitionBy("user_id").orderBy("session_ts", "team_id")
    starts = user_sessions.where("session_type = 'start' and team_id is not null and user_id is not null").select("user_id", "session_ts", "team_id", "user_session_id")
    moved = F.coalesce((F.col("team_id") != F.lag("team_id").over(ordered)).cast("int"), F.lit(1))
    numbered = starts.withColumn("moved", moved).withColumn("stint", F.sum("moved").over(ordered.rangeBetween(Window.unboundedPreceding, 0)).cast("int"))
    stints = numbered.groupBy("user_id", "stint").agg(
        F.any_value("team_id").alias("team_id"), F.min("session_ts").alias("from_ts"), F.count_distinct("user_session_id").alias("sessions"))
    begun = stints.select("user_id", F.col("from_ts").alias("ts"), F.struct("from_ts", "stint").alias("stint"))
    clicks = game_clicks.select("click_id", "user_id", F.col("click_ts").alias("ts"), "is_hit").dropDuplicates(["click_id"])
    played = carried_forward(clicks.unionByName(begun, allowMissingColumns=True), "stint").where("click_id is not null and stint is not null")
    counts = played.groupBy("user_id", "stint.stint").agg(F.count("*").alias("game_clicks"), F.sum("is_hit").alias("hits"))
    until = F.lead("from_ts").over(Window.partitionBy("user_id").orderBy("stint"))
    return stints.withColumn("to_ts", until).join(counts, ["user_id", "stint"], "left").select(
        "user_id", "stint", "team_id", "from_ts", "to_ts", "sessions", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("game_clicks", "hits")))


def team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team each player has belonged to, when, and how the player did there."""
    t = load_game_tables(spark, data_dir)
    return build_team_history(t.user_sessions, t.game_clicks)


def build_ad_attribution(buy_clicks: DataFrame, ad_clicks: DataFrame) -> DataFrame:
    """Purchases and ad clicks are sorted together within a player's hour, so that a player with very
    many clicks is spread over many tasks. The last ad click of earlier hours is handed on through one
    row per player and hour."""
    ads = ad_clicks.where("user_id is not null").select("user_id", F.col("ad_ts").alias("ts"), F.struct("ad_ts", "tx_id", "ad_id", "ad_category").alias("ad"))
    buys = buy_clicks.select("tx_id", "user_id", "buy_ts", "price").dropDuplicates(["tx_id"])
    events = buys.withColumn("ts", F.col("buy_ts")).unionByName(ads, allowMissingColumns=True).withColumn(
        "hour", F.floor(F.unix_seconds("ts") / 3600))
    so_far = Window.partitionBy("user_id", "hour").orderBy("ts", F.col("ad").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    own = events.withColumn("ad", F.max("ad").over(so_far)).where("tx_id is not null")
    before = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = events.where("user_id is not null").groupBy("user_id", "hour").agg(F.max("ad").alias("ad")).select(
        "user_id", "hour", F.max("ad").over(before).alias("earlier"))
    return own.join(earlier, ["user_id", "hour"], "left").withColumn("ad", F.coalesce("ad", "earlier")).withColumn("ad_ts", F.col("ad.ad_ts")).select(
        "tx_id", "user_id", "buy_ts", "price", F.col("ad.tx_id").alias("ad_tx_id"), "ad.ad_id", "ad.ad_category",
        seconds_between("ad_ts", "buy_ts").alias("seconds_since_ad"))


def ad_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the advertisement its player clicked last before it."""
    t = load_game_tables(spark, data_dir)
    return build_ad_attribution(t.buy_clicks, t.ad_clicks)
