"""The team chat graph from the text chat logs.

Vertices are (label, id) with labels User, Team and TeamChatSession; edges are
(edge_type, src_id, dst_id, ts): CreatesSession user to session and OwnedBy session to
team from the creation log, Join and Leaves user to session from the other two. An edge's
identity includes its time text, so the same endpoints at two times are two edges.
Rows with an id text that is not a number, or without a time, are quarantined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.expressions import id_from_text, is_id_text
from playerpulse.session import broadcast_if_small

ID_COLUMNS = {
    "chat_create": ("user_id", "team_id", "chat_session_id"),
    "chat_join": ("user_id", "chat_session_id"),
    "chat_leave": ("user_id", "chat_session_id"),
}
EDGE_SCHEMA = "edge_type string, src_id bigint, dst_id bigint, ts string"


def _ts_missing(ts: Column) -> Column:
    return ts.isNull() | (ts == F.lit(""))


def _ids_valid(source: str) -> Column:
    cond = F.lit(True)
    for c in ID_COLUMNS[source]:
        cond = cond & id_from_text(F.col(c)).isNotNull()
    return cond


def rejects(df: DataFrame, source: str) -> DataFrame:
    """Rows of one chat log with an invalid id or a missing time, raw text kept."""
    ok_ids = _ids_valid(source)
    team = F.col("team_id") if "team_id" in ID_COLUMNS[source] else F.lit(None).cast("string")
    return df.where(~ok_ids | _ts_missing(F.col("ts"))).select(
        F.lit(source).alias("source"), "user_id", team.alias("team_id"), "chat_session_id", "ts",
        F.when(~ok_ids, F.lit("bad_id")).otherwise(F.lit("missing_ts")).alias("reason"),
    )


def all_rejects(create: DataFrame, join: DataFrame, leave: DataFrame) -> DataFrame:
    return rejects(create, "chat_create").unionByName(rejects(join, "chat_join")).unionByName(rejects(leave, "chat_leave"))


def accepted(df: DataFrame, source: str) -> DataFrame:
    """Rows of one chat log with every id parsed to an integer and a time present."""
    parsed = [id_from_text(c).alias(c) for c in ID_COLUMNS[source]]
    return df.where(_ids_valid(source) & ~_ts_missing(F.col("ts"))).select(*parsed, "ts")


def creation_edges(create_ok: DataFrame) -> DataFrame:
    return create_ok.select(
        F.col("user_id").alias("src_id"), F.col("chat_session_id").alias("dst_id"), "ts"
    ).distinct()


def ownership_edges(create_ok: DataFrame) -> DataFrame:
    return create_ok.select(
        F.col("chat_session_id").alias("src_id"), F.col("team_id").alias("dst_id"), "ts"
    ).distinct()


def edges(create: DataFrame, join: DataFrame, leave: DataFrame) -> DataFrame:
    """Every distinct edge of the three logs' accepted rows."""
    c = accepted(create, "chat_create")
    j = accepted(join, "chat_join")
    lv = accepted(leave, "chat_leave")

    def typed(df: DataFrame, kind: str, src: str, dst: str) -> DataFrame:
        return df.select(F.lit(kind).alias("edge_type"), F.col(src).alias("src_id"), F.col(dst).alias("dst_id"), "ts")

    parts = [
        typed(c, "CreatesSession", "user_id", "chat_session_id"),
        typed(c, "OwnedBy", "chat_session_id", "team_id"),
        typed(j, "Join", "user_id", "chat_session_id"),
        typed(lv, "Leaves", "user_id", "chat_session_id"),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def vertices(create: DataFrame, join: DataFrame, leave: DataFrame) -> DataFrame:
    """Every distinct (label, id) named by the three logs' accepted rows."""
    c = accepted(create, "chat_create")
    j = accepted(join, "chat_join")
    lv = accepted(leave, "chat_leave")

    def labelled(df: DataFrame, label: str, col: str) -> DataFrame:
        return df.select(F.lit(label).alias("label"), F.col(col).alias("id"))

    parts = [labelled(df, "User", "user_id") for df in (c, j, lv)]
    parts.append(labelled(c, "Team", "team_id"))
    parts += [labelled(df, "TeamChatSession", "chat_session_id") for df in (c, j, lv)]
    return reduce(DataFrame.unionByName, parts).distinct()


def paths(create: DataFrame, teams: DataFrame) -> DataFrame:
    """Creator -> chat session -> team paths for the teams in ``teams`` (column team_id).

    Ownership edges are filtered to the wanted teams first; creation edges then join them on
    the chat session, so a session with m creation and n ownership edges gives m x n paths.
    """
    ok = accepted(create, "chat_create")
    owned = ownership_edges(ok).join(teams.select(F.col("team_id").alias("dst_id")), "dst_id", "left_semi")
    created = creation_edges(ok)
    return created.alias("c").join(owned.alias("o"), F.col("c.dst_id") == F.col("o.src_id")).select(
        F.col("c.src_id").alias("user_id"),
        F.col("c.dst_id").alias("chat_session_id"),
        F.col("o.dst_id").alias("team_id"),
        F.col("c.ts").alias("created_ts"),
        F.col("o.ts").alias("owned_ts"),
    )


def repeated_sessions(create: DataFrame) -> DataFrame:
    """Chat sessions with more than one distinct (user, team, time) creation record."""
    ok = accepted(create, "chat_create")
    return ok.select("chat_session_id", "user_id", "team_id", "ts").distinct().groupBy("chat_session_id").agg(
        F.count("*").alias("rows")
    ).where(F.col("rows") > 1)


def team_activity(create: DataFrame, join: DataFrame, leave: DataFrame) -> DataFrame:
    """Per team owning a chat session: sessions, distinct creators, and join and leave edges
    into its sessions.

    Join and leave edges are first counted per chat session (partial aggregation, so a session
    drawing most of the joins is one row per partition), then the per-session counts meet the
    session -> team ownership pairs, which have one row per session and team.
    """
    c = accepted(create, "chat_create")
    owned = c.select("chat_session_id", "team_id").distinct()

    def per_session(df: DataFrame, source: str, name: str) -> DataFrame:
        return accepted(df, source).select("user_id", "chat_session_id", "ts").distinct().groupBy(
            "chat_session_id"
        ).agg(F.count("*").alias(name))

    counts = per_session(join, "chat_join", "joins").join(per_session(leave, "chat_leave", "leaves"), "chat_session_id", "full")
    sessions = owned.join(counts, "chat_session_id", "left").groupBy("team_id").agg(
        F.count("*").alias("chat_sessions"),
        F.coalesce(F.sum("joins"), F.lit(0)).cast("long").alias("joins"),
        F.coalesce(F.sum("leaves"), F.lit(0)).cast("long").alias("leaves"),
    )
    creators = c.select("team_id", "user_id").distinct().groupBy("team_id").agg(F.count("*").alias("creators"))
    return sessions.join(creators, "team_id", "left").select(
        "team_id", "chat_sessions", F.coalesce("creators", F.lit(0)).cast("long").alias("creators"), "joins", "leaves"
    )


def session_lifetimes(create: DataFrame, join: DataFrame, leave: DataFrame) -> DataFrame:
    """Per chat session: earliest creation and join, latest leave, participants and the seconds between
    creation and last leave. Rows whose time text is no UTC time are ignored.

    Rows are first reduced to one per session and player, so that a session that draws most of the
    joins is shared out among many tasks.
    """
    time = F.when(F.col("ts").rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"), F.concat("ts", F.lit("Z"))).try_cast("timestamp")
    logs = [(create, "chat_create"), (join, "chat_join"), (leave, "chat_leave")]
    rows = reduce(DataFrame.unionByName, [
        accepted(df, source).select("chat_session_id", "user_id", F.lit(source).alias("source"), time.alias("at")) for df, source in logs])

    def at(source: str) -> Column:
        return F.when(F.col("source") == source, F.col("at"))

    players = rows.where("at is not null").groupBy("chat_session_id", "user_id").agg(
        F.min(at("chat_create")).alias("created_at"), F.min(at("chat_join")).alias("first_join"), F.max(at("chat_leave")).alias("last_leave"))
    return players.groupBy("chat_session_id").agg(
        F.min("created_at").alias("created_at"), F.min("first_join").alias("first_join"), F.max("last_leave").alias("last_leave"),
        F.count("*").alias("participants"),
    ).withColumn("active_seconds", F.unix_seconds("last_leave") - F.unix_seconds("created_at"))


def missing_from(stored: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Those of ``rows``, a stored table, whose keys ``stored`` lacks.

    The stored graph is first reduced to the keys that the rows share with it. A load of bounded size is broadcast
    for that, so the graph is read but not shuffled, however large it has grown."""
    known = stored.select(*keys).join(broadcast_if_small(rows.select(*keys)), keys, "left_semi").distinct()
    return rows.join(known, keys, "left_anti")


def followers(edges: DataFrame) -> DataFrame:
    """Distinct ``(follower, followed)``: who joined a chat session that someone else created."""
    joined = edges.where("edge_type = 'Join'").select(F.col("src_id").alias("follower"), "dst_id").distinct()
    created = edges.where("edge_type = 'CreatesSession'").select(F.col("src_id").alias("followed"), "dst_id").distinct()
    return joined.join(created, "dst_id").where("follower <> followed").select("follower", "followed").distinct()
