"""Daily activity, retention, sessions, attribution and the derived threshold on worked examples."""

import datetime as dt

from playerpulse.plans import activity
from playerpulse.sources.tables import GameTables
from playerpulse.streaming.threshold import derive_threshold

from .frames import frame


def at(text):
    return dt.datetime.fromisoformat(f"2025-{text}+00:00")


def tables(spark):
    sessions = frame(spark, "user_sessions", [
        (1, 50, at("03-01T23:59:59.900000"), 1, "start", "mac"), (2, 50, at("03-02T00:00:01.100000"), 1, "end", "linux"),
        (3, 51, at("03-12T10:00:00"), 2, "start", None)], ["seq", "user_session_id", "session_ts", "user_id", "session_type", "platform_type"])
    games = frame(spark, "game_clicks", [(1, at("03-02T01:00:00"), 1, 50, 1)] * 2 + [(2, at("03-04T01:00:00"), None, 50, None)],
                  ["click_id", "click_ts", "user_id", "user_session_id", "is_hit"])
    buys = frame(spark, "buy_clicks", [(1, at("03-02T05:00:00"), 1, 50, 2.5), (2, at("03-04T05:00:00"), 1, 99, None), (3, at("03-01T00:00:00"), None, 50, 1.0)],
                 ["tx_id", "buy_ts", "user_id", "user_session_id", "price"])
    ads = frame(spark, "ad_clicks", [(7, at("03-02T05:00:00"), 1, None), (6, at("03-02T05:00:00"), 1, 4), (8, at("03-02T05:00:01"), 1, 5), (9, at("03-01T00:00:00"), None, 6)],
                ["tx_id", "ad_ts", "user_id", "ad_id"])
    return GameTables(None, sessions, None, buys, games, ads)


def test_daily_activity_fills_days_and_counts_copies_once(spark):
    rows = {r.day.day: tuple(r)[1:] for r in activity.build_daily_activity(tables(spark)).collect()}
    assert sorted(rows) == list(range(1, 13))
    assert rows[1] == (1, 1, 0, 1, 1, 1.0) and rows[2] == (1, 0, 1, 3, 1, 2.5)
    assert rows[3] == (0, 0, 0, 0, 0, 0.0) and rows[4] == (1, 0, 1, 0, 1, 0.0) and rows[12][:2] == (1, 1)


def test_retention_lists_weeks_in_which_nobody_returned(spark):
    rows = sorted(map(tuple, activity.build_weekly_retention(tables(spark).user_sessions).collect()))
    first, last = dt.date(2025, 2, 24), dt.date(2025, 3, 10)
    assert rows == [(first, 0, 1, 1, 1.0), (first, 1, 1, 0, 0.0), (first, 2, 1, 0, 0.0), (last, 0, 1, 1, 1.0)]


def test_play_sessions(spark):
    rows = {r.user_session_id: r for r in activity.build_play_sessions(tables(spark)).collect()}
    a = rows[50]
    assert set(rows) == {50, 51} and rows[51].duration_seconds is None and rows[51].revenue == 0.0
    assert (a.platform_type, a.duration_seconds, a.game_clicks, a.hits, a.ad_clicks, a.purchases, a.revenue) == ("mac", 1, 2, 1, 0, 2, 3.5)


def test_last_advertisement_before_a_purchase(spark):
    t = tables(spark)
    rows = {r.tx_id: (r.ad_tx_id, r.ad_id, r.seconds_since_ad) for r in activity.build_ad_attribution(t.buy_clicks, t.ad_clicks).collect()}
    assert rows == {1: (7, None, 0), 2: (8, 5, 2 * 86400 - 1), 3: (None, None, None)}


def test_threshold_weighs_players_not_clicks(spark):
    schema = "user_id long, hit_count long, game_clicks_count long"
    rollup = spark.createDataFrame([(1, 1, 2), (2, 0, 8), (3, 0, 0)], schema)
    assert tuple(derive_threshold(rollup).first()) == (2, 0.25, 1, 1)
    assert tuple(derive_threshold(rollup.limit(0)).first()) == (0, None, 0, 0)
