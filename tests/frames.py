"""Small hand-built inputs with the declared schemas."""

from __future__ import annotations

import datetime as dt

from playerpulse.sources.schemas import SCHEMAS
from playerpulse.sources.tables import GameTables


def frame(spark, table, rows, columns):
    """A frame of ``table``'s declared schema holding ``rows`` for ``columns``; other columns null."""
    schema = SCHEMAS[table]
    names = [f.name for f in schema.fields]
    full = [tuple(dict(zip(columns, r)).get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


def d(text):
    return dt.date.fromisoformat(text) if text else None


def profile_case(spark) -> GameTables:
    """The worked example: seven players covering missing registrations, sessions, teams and logs."""
    users = frame(spark, "users", [
        (1, d("1990-12-31"), "US"), (2, d("1985-01-01"), None), (3, d("2000-06-15"), None),
        (4, None, "DE"), (5, d("1970-03-03"), "DE"),
    ], ["user_id", "dob", "country"])
    sessions = frame(spark, "user_sessions", [
        (1, 1, 10, "iphone"), (2, 1, 20, "mac"), (3, 2, 10, "android"), (4, 3, None, "android"),
        (5, 3, 20, "mac"), (6, 4, 0, "linux"), (7, 6, 30, "mac"),
    ], ["seq", "user_id", "team_id", "platform_type"])
    teams = frame(spark, "teams", [(0, 0.1), (10, 0.5), (20, 0.9)], ["team_id", "strength"])
    buys = frame(spark, "buy_clicks", [
        (1, 1, 2.0), (1, 1, 3.0), (2, 1, None), (4, 2, 1.0), (None, 1, 9.0),
    ], ["user_id", "buy_id", "price"])
    game_rows = []
    click = 0
    for user, clicks, hits in [(1, 4, 1), (2, 10, 1), (3, 2, 1), (4, 5, 1), (6, 4, 0)]:
        for i in range(clicks):
            click += 1
            game_rows.append((user, click, 1 if i < hits else 0))
    games = frame(spark, "game_clicks", game_rows, ["user_id", "click_id", "is_hit"])
    ads = frame(spark, "ad_clicks", [(1, 1), (1, 2), (1, None), (2, 1), (4, 1), (7, 1)], ["user_id", "ad_id"])
    return GameTables(users, sessions, teams, buys, games, ads)
