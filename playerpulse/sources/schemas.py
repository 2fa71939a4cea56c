"""Declared schemas of the game telemetry exports.

Every job reads its inputs with these schemas so that a missing or retyped column fails the
job at once instead of silently producing nulls.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
TS, DT = T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


USERS = _schema(
    ("user_id", L), ("signup_ts", TS), ("nick", S), ("twitter", S), ("dob", DT), ("country", S)
)
USER_SESSIONS = _schema(
    ("user_session_id", L), ("seq", L), ("session_ts", TS), ("user_id", L), ("team_id", L),
    ("assignment_id", L), ("session_type", S), ("team_level", I), ("platform_type", S),
)
TEAMS = _schema(
    ("team_id", L), ("name", S), ("team_creation_ts", TS), ("team_end_ts", TS),
    ("strength", D), ("current_level", I),
)
GAME_CLICKS = _schema(
    ("click_id", L), ("click_ts", TS), ("user_id", L), ("user_session_id", L), ("is_hit", I),
    ("team_id", L), ("team_level", I),
)
BUY_CLICKS = _schema(
    ("tx_id", L), ("buy_ts", TS), ("user_session_id", L), ("team_id", L), ("user_id", L),
    ("buy_id", L), ("price", D),
)
AD_CLICKS = _schema(
    ("tx_id", L), ("ad_ts", TS), ("user_session_id", L), ("team_id", L), ("user_id", L),
    ("ad_id", L), ("ad_category", S),
)
# The chat logs are headerless text exports: every column holds the text of the value.
CHAT_CREATE = _schema(("user_id", S), ("team_id", S), ("chat_session_id", S), ("ts", S))
CHAT_JOIN = _schema(("user_id", S), ("chat_session_id", S), ("ts", S))
CHAT_LEAVE = _schema(("user_id", S), ("chat_session_id", S), ("ts", S))
GAZETTEER = _schema(("country", S), ("latitude", D), ("longitude", D))

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "user_sessions": USER_SESSIONS,
    "teams": TEAMS,
    "game_clicks": GAME_CLICKS,
    "buy_clicks": BUY_CLICKS,
    "ad_clicks": AD_CLICKS,
    "chat_create": CHAT_CREATE,
    "chat_join": CHAT_JOIN,
    "chat_leave": CHAT_LEAVE,
    "gazetteer": GAZETTEER,
}

PROFILE_INPUTS = ("users", "user_sessions", "teams", "buy_clicks", "game_clicks", "ad_clicks")
CHAT_INPUTS = ("chat_create", "chat_join", "chat_leave")
