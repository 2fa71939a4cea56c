"""Per-player rollups of the session and click logs.

Every rollup is a grouped aggregate on ``user_id``. Spark aggregates each input partition
before the shuffle, so a player with a tenth of all clicks (an automated player) reaches
the reducer as one partial row per partition, never as a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_SESSION_FIELDS = ("seq", "user_session_id", "team_id", "platform_type")


def first_session_per_user(sessions: DataFrame) -> DataFrame:
    """Each player's session row with the smallest ``seq`` (file order), nulls kept.

    ``min`` over a struct led by ``seq`` picks that row's values in one partial aggregate;
    copies of a row share their ``seq`` and so agree on every field.
    """
    first = F.min(F.struct(*FIRST_SESSION_FIELDS)).alias("first")
    return (
        sessions.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(first)
        .select("user_id", *[F.col(f"first.{c}").alias(c) for c in FIRST_SESSION_FIELDS])
    )


def purchase_rollup(buy_clicks: DataFrame) -> DataFrame:
    """Per player: summed price (0 when every price is missing) and rows with a buy id."""
    return (
        buy_clicks.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.coalesce(F.sum("price"), F.lit(0.0)).alias("price_sum"),
            F.count("buy_id").alias("buy_clicks_count"),
        )
    )


def game_rollup(game_clicks: DataFrame) -> DataFrame:
    """Per player: summed hits (0 when all missing) and rows with a click id."""
    return (
        game_clicks.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.coalesce(F.sum("is_hit"), F.lit(0)).cast("long").alias("hit_count"),
            F.count("click_id").alias("game_clicks_count"),
        )
    )


def ad_rollup(ad_clicks: DataFrame) -> DataFrame:
    """Per player: rows with an advertisement id."""
    return (
        ad_clicks.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count("ad_id").alias("ad_clicks_count"))
    )


LOG_COLUMNS = {
    "price": "double",
    "buy_id": "long",
    "is_hit": "int",
    "click_id": "long",
    "ad_id": "long",
}
SOURCE_BUY, SOURCE_GAME, SOURCE_AD = 1, 2, 3


def _tagged(df: DataFrame, source: int, keep: set[str]) -> DataFrame:
    cols = [F.col("user_id"), F.lit(source).alias("source")]
    for name, kind in LOG_COLUMNS.items():
        cols.append(F.col(name).cast(kind).alias(name) if name in keep else F.lit(None).cast(kind).alias(name))
    return df.where(F.col("user_id").isNotNull()).select(*cols)


def tagged_logs(buy_clicks: DataFrame, game_clicks: DataFrame, ad_clicks: DataFrame) -> DataFrame:
    """The three click logs as one row set tagged by source, for a single grouped pass."""
    return (
        _tagged(buy_clicks, SOURCE_BUY, {"price", "buy_id"})
        .unionByName(_tagged(game_clicks, SOURCE_GAME, {"is_hit", "click_id"}))
        .unionByName(_tagged(ad_clicks, SOURCE_AD, {"ad_id"}))
    )


LOG_MEASURES = ("in_buy", "in_game", "in_ad", "price_total", "buy_rows", "hits", "click_rows", "ad_rows")


def log_measures() -> list:
    """Aggregates over tagged log rows. All are fixed-width, so Spark hash-aggregates them
    and they merge by plain addition (``max`` for the presence flags)."""
    return [
        F.max(F.col("source") == SOURCE_BUY).alias("in_buy"),
        F.max(F.col("source") == SOURCE_GAME).alias("in_game"),
        F.max(F.col("source") == SOURCE_AD).alias("in_ad"),
        F.sum("price").alias("price_total"),
        F.count("buy_id").alias("buy_rows"),
        F.sum("is_hit").alias("hits"),
        F.count("click_id").alias("click_rows"),
        F.count("ad_id").alias("ad_rows"),
    ]


def measures_to_rollups(df: DataFrame) -> DataFrame:
    """Rollup columns from ``log_measures``; null for a player without rows in that log."""
    return df.withColumns({
        "price_sum": F.when(F.col("in_buy"), F.coalesce("price_total", F.lit(0.0))),
        "buy_clicks_count": F.when(F.col("in_buy"), F.col("buy_rows")),
        "hit_count": F.when(F.col("in_game"), F.coalesce("hits", F.lit(0)).cast("long")),
        "game_clicks_count": F.when(F.col("in_game"), F.col("click_rows")),
        "ad_clicks_count": F.when(F.col("in_ad"), F.col("ad_rows")),
    }).drop(*LOG_MEASURES)


ROLLUP_COLUMNS = ("price_sum", "buy_clicks_count", "hit_count", "game_clicks_count", "ad_clicks_count")


def log_rollups(buy_clicks: DataFrame, game_clicks: DataFrame, ad_clicks: DataFrame) -> DataFrame:
    """One row per player seen in any click log with all five rollup columns, in one shuffle."""
    grouped = tagged_logs(buy_clicks, game_clicks, ad_clicks).groupBy("user_id").agg(*log_measures())
    return measures_to_rollups(grouped)


def player_activity(
    sessions: DataFrame, buy_clicks: DataFrame, game_clicks: DataFrame, ad_clicks: DataFrame
) -> DataFrame:
    """One row per player seen in the sessions or any click log.

    The click logs are aggregated together in one hash-aggregate shuffle; the sessions in
    their own first-row aggregate. Both come out hash-partitioned on ``user_id``, so the
    full join between them needs no further exchange.
    """
    first = first_session_per_user(sessions).select("user_id", "team_id", "platform_type")
    return first.join(log_rollups(buy_clicks, game_clicks, ad_clicks), "user_id", "full")
