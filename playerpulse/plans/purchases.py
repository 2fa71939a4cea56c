"""What brings the game its revenue: subtotals by month, platform and item, advertisements that lead to
purchases, and who is going to buy next month.

Months are those of UTC. A purchase or ad click sent twice has one ``tx_id`` and counts once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playerpulse.plans.activity import SECONDS_PER_DAY, utc_day
from playerpulse.session import cut
from playerpulse.sources.tables import GameTables, load_game_tables

DAY = SECONDS_PER_DAY * 1_000_000
FORECAST_MONTH = dt.date(2025, 5, 1)


def month_of(ts: str) -> Column:
    return F.trunc(F.date_from_unix_date(utc_day(ts)), "month")


def build_revenue_report(buy_clicks: DataFrame, user_sessions: DataFrame) -> DataFrame:
    platform = F.lower(F.regexp_replace(F.min_by("platform_type", "seq"), r"^\s+|\s+$", ""))
    sessions = user_sessions.where("user_session_id is not null").groupBy("user_session_id").agg(platform.alias("platform"))
    bought = buy_clicks.dropDuplicates(["tx_id"]).select("user_session_id", "user_id", "price", month_of("buy_ts").alias("month"), F.col("buy_id").alias("item"))
    names = ("month", "platform", "item")
    parts = F.concat_ws("+", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in names))
    return bought.join(sessions, "user_session_id", "left").cube(*names).agg(
        F.when(parts == "", F.lit("total")).otherwise(parts).alias("breakdown"), F.count("*").alias("purchases"),
        F.count_distinct("user_id").alias("paying_players"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"),
    ).select("breakdown", *names, "purchases", "paying_players", "revenue")


def revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, paying players and revenue by month, platform and item, with all subtotals."""
    t = load_game_tables(spark, data_dir)
    return build_revenue_report(t.buy_clicks, t.user_sessions)


def build_ad_conversion(ad_clicks: DataFrame, buy_clicks: DataFrame) -> DataFrame:
    """Clicks and purchases never meet pair by pair. A click covers the day after it, or less if the player clicks the same
    advertisement again before; so each purchase lies in one covered stretch per advertisement. What a
    stretch holds is the difference of two running totals, kept per player and day with the totals of earlier days."""
    clicks = ad_clicks.dropDuplicates(["tx_id"]).where("ad_id is not null").select("tx_id", "user_id", "ad_id", F.unix_micros("ad_ts").alias("at"))
    again = F.lead("at").over(Window.partitionBy("user_id", "ad_id").orderBy("at", "tx_id")) - 1
    known = clicks.where("user_id is not null").withColumn("until", F.least(F.col("at") + DAY, again))
    bought = buy_clicks.where("user_id is not null").dropDuplicates(["tx_id"]).select(
        "user_id", F.unix_micros("buy_ts").alias("at"), F.lit(1).alias("bought"), F.coalesce("price", F.lit(0.0)).alias("price"), F.unix_micros("buy_ts").alias("buy_at"))
    ends = known.select("user_id", F.col("until").alias("at"), "ad_id", F.lit(1).alias("sign"))
    begins = known.select("user_id", "at", "ad_id", F.lit(-1).alias("sign"))
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [bought, begins, ends]).withColumn("day", F.expr(f"`at` div {DAY}"))

    day = Window.partitionBy("user_id", "day").orderBy("at")
    days = Window.partitionBy("user_id").orderBy("day")
    totals = events.groupBy("user_id", "day").agg(F.sum("bought").alias("n"), F.sum("price").alias("sum"), F.min("buy_at").alias("first"))
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("user_id", "day", F.sum("n").over(earlier).alias("n"), F.sum("sum").over(earlier).alias("sum"),
                           F.min("first").over(days.rowsBetween(1, Window.unboundedFollowing)).alias("later"))

    def so_far(column: str) -> Column:
        """The running total up to the end of a stretch, or before its beginning."""
        begin = F.sum(column).over(day.rangeBetween(Window.unboundedPreceding, -1))
        return F.coalesce(F.when(F.col("sign") < 0, begin).otherwise(F.sum(column).over(day.rangeBetween(Window.unboundedPreceding, 0))), F.lit(0))

    following = F.min("buy_at").over(day.rangeBetween(0, Window.unboundedFollowing))
    seen = events.withColumns({"n_day": so_far("bought"), "sum_day": so_far("price"), "next": following}).where("ad_id is not null").join(totals, ["user_id", "day"])
    converted = (F.col("sign") < 0) & (F.coalesce("next", "later") <= F.col("at") + DAY)
    held = seen.groupBy("ad_id").agg(
        F.count_if(converted).alias("converted_clicks"), F.sum(F.col("sign") * (F.col("n_day") + F.coalesce("n", F.lit(0)))).alias("purchases"),
        F.sum(F.col("sign") * (F.col("sum_day") + F.coalesce("sum", F.lit(0.0))).cast("decimal(38,9)")).cast("double").alias("revenue"))
    counts = clicks.groupBy("ad_id").agg(F.count("*").alias("clicks"))
    joined = counts.join(held, "ad_id", "left").fillna(0, ["converted_clicks", "purchases", "revenue"])
    return joined.select("ad_id", "clicks", "converted_clicks", (F.col("converted_clicks") / F.col("clicks")).alias("conversion_rate"), "purchases", "revenue")


def ad_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per advertisement, the clicks that a purchase followed within a day, and the revenue that followed."""
    t = load_game_tables(spark, data_dir)
    return build_ad_conversion(t.ad_clicks, t.buy_clicks)


def month_activity(t: GameTables, month: dt.date) -> DataFrame:
    """Per player active in ``month``: purchases, money spent, ad clicks, game clicks and session rows."""
    logs = [(t.buy_clicks, "buy_ts", "buys"), (t.ad_clicks, "ad_ts", "ads"), (t.game_clicks, "click_ts", "games"), (t.user_sessions, "session_ts", "sessions")]
    begin, end = (F.lit(int(dt.datetime(m.year, m.month, 1, tzinfo=dt.timezone.utc).timestamp())) for m in (month, next_month(month)))
    parts = [df.where((F.unix_seconds(ts) >= begin) & (F.unix_seconds(ts) < end) & F.col("user_id").isNotNull()).select("user_id", F.lit(name).alias("log")) for df, ts, name in logs]
    return reduce(DataFrame.unionByName, parts).groupBy("user_id").agg(*(F.count_if(F.col("log") == name).alias(name) for _, _, name in logs))


def next_month(month: dt.date, step: int = 1) -> dt.date:
    count = month.year * 12 + month.month - 1 + step
    return dt.date(count // 12, count % 12 + 1, 1)


def purchase_features() -> list[Column]:
    return [(F.col("buys") > 0).cast("double").alias("f0"), *(F.log1p(F.col(c).cast("double")).alias(f"f{i}") for i, c in enumerate(("buys", "ads", "games", "sessions"), 1))]


def build_purchase_forecast(t: GameTables, month: dt.date = FORECAST_MONTH) -> DataFrame:
    """A logistic regression learns from the month before last who bought in the last month, and is applied to the last month's
    players. Without purchases to learn from, every player gets the smoothed share of buyers."""
    last = cut(month_activity(t, next_month(month, -1)))
    past = month_activity(t, next_month(month, -2)).join(last.where("buys > 0").select("user_id", F.lit(1.0).alias("label")), "user_id", "left").fillna(0.0, ["label"])
    past = cut(past.select("label", *purchase_features()))
    players, buyers = past.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < buyers < players:
        names = [c for c in past.columns if c != "label"]
        vectors = VectorAssembler(inputCols=names, outputCol="features").transform(past)
        model = LogisticRegression(regParam=1e-3, maxIter=100).fit(vectors)
        score = reduce(lambda total, part: total + part, [F.lit(float(w)) * F.col(c) for w, c in zip(model.coefficients, names)], F.lit(float(model.intercept)))
        chance = 1 / (1 + F.exp(-score))
    else:
        chance = F.lit((buyers + 1) / (players + 2))
    begin, end = (F.lit(int(dt.datetime(m.year, m.month, 1, tzinfo=dt.timezone.utc).timestamp())) for m in (month, next_month(month)))
    bought = t.buy_clicks.where((F.unix_seconds("buy_ts") >= begin) & (F.unix_seconds("buy_ts") < end)).select("user_id", F.lit(True).alias("bought")).distinct()
    probability = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), chance))
    return last.select("user_id", *purchase_features()).select("user_id", probability.alias("probability")).join(bought, "user_id", "left").select(
        "user_id", F.coalesce("bought", F.lit(False)).alias("bought"), "probability")


def purchase_forecast(spark: SparkSession, data_dir: str, month: dt.date = FORECAST_MONTH) -> DataFrame:
    """The chance that each player active in the month before ``month`` buys something in it, and whether the player did."""
    return build_purchase_forecast(load_game_tables(spark, data_dir), month)
