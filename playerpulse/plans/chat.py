"""Team chat graph jobs: rejects, vertices, edges, paths of chosen teams and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.operators import chat
from playerpulse.operators.influence import influence
from playerpulse.plans.teams import build_most_active_teams
from playerpulse.plans.profile import profile_of
from playerpulse.session import cut
from playerpulse.sources.store import TableStore, default_store
from playerpulse.sources.tables import ChatTables, load_chat_tables, load_game_tables

# Teams whose chat paths the study lists.
PATH_TEAMS = [28, 100, 82, 22, 18, 9, 77, 20, 66, 57]
TOP_TEAMS = 10


def chat_rejects_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_chat_tables(spark, data_dir)
    return chat.all_rejects(c.chat_create, c.chat_join, c.chat_leave)


def chat_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat rows with a malformed id or no time, written to quarantine table ``chat_rejects``."""
    store = default_store(spark, data_dir)
    store.write("chat_rejects", chat_rejects_frame(spark, data_dir))
    return store.read("chat_rejects")


def merge_new(store: TableStore, name: str, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add to stored table ``name`` those of the distinct ``rows`` whose keys it lacks, and return it.

    New rows are appended as one part that appears only once complete. So loading the same input
    again writes nothing, and a load that was stopped can simply be repeated.
    """
    stored = store.read_parts(name)
    if stored is not None:
        rows = cut(chat.missing_from(stored, cut(rows), keys))
    if stored is None or not rows.isEmpty():
        store.append(name, rows, store.next_part(name))
    return store.read_parts(name)


def quarantine(c: ChatTables, store: TableStore) -> None:
    store.write("chat_rejects", chat.all_rejects(c.chat_create, c.chat_join, c.chat_leave))


def chat_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the chat logs into the stored graph and return its vertices."""
    c, store = load_chat_tables(spark, data_dir), default_store(spark, data_dir)
    quarantine(c, store)
    return merge_new(store, "chat_graph_vertices", chat.vertices(c.chat_create, c.chat_join, c.chat_leave), ["label", "id"])


def chat_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the chat logs into the stored graph and return its edges."""
    c, store = load_chat_tables(spark, data_dir), default_store(spark, data_dir)
    quarantine(c, store)
    return merge_new(store, "chat_graph_edges", chat.edges(c.chat_create, c.chat_join, c.chat_leave), ["edge_type", "src_id", "dst_id", "ts"])


def team_chat_paths(spark: SparkSession, data_dir: str, teams: list[int] | None = None) -> DataFrame:
    """Creator -> chat session -> team paths of a fixed list of teams."""
    wanted = spark.createDataFrame([(int(t),) for t in (PATH_TEAMS if teams is None else teams)], "team_id bigint")
    return chat.paths(load_chat_tables(spark, data_dir).chat_create, wanted)


def top_team_chat_paths(spark: SparkSession, data_dir: str, n: int = TOP_TEAMS) -> DataFrame:
    """Chat paths of the ``n`` most active teams of the click ranking, with each team's rank.
    The top teams are at most ``n`` rows, which Spark broadcasts by their measured size."""
    top = build_most_active_teams(profile_of(spark, data_dir)).where(F.col("rank") < n).select("team_id", "rank")
    found = chat.paths(load_chat_tables(spark, data_dir).chat_create, top)
    return found.join(top, "team_id").select(
        "user_id", "chat_session_id", "team_id", "created_ts", "owned_ts", F.col("rank").alias("team_rank")
    )


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player and team ids with several rows, and chat sessions with several creation records."""
    t = load_game_tables(spark, data_dir)
    c = load_chat_tables(spark, data_dir)

    def repeated(df: DataFrame, key: str, entity: str) -> DataFrame:
        return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("rows")).where(
            F.col("rows") > 1
        ).select(F.lit(entity).alias("entity"), F.col(key).alias("id"), "rows")

    sessions = chat.repeated_sessions(c.chat_create).select(
        F.lit("chat_session").alias("entity"), F.col("chat_session_id").alias("id"), "rows"
    )
    return repeated(t.users, "user_id", "user").unionByName(repeated(t.teams, "team_id", "team")).unionByName(sessions)


def team_chat_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team owning chat sessions: sessions, distinct creators, join and leave edges into
    them, beside the team's rank in the click ranking (null when unranked)."""
    c = load_chat_tables(spark, data_dir)
    activity = chat.team_activity(c.chat_create, c.chat_join, c.chat_leave)
    ranks = build_most_active_teams(profile_of(spark, data_dir)).select("team_id", F.col("rank").alias("click_rank"))
    return activity.join(ranks, "team_id", "left")


def chat_session_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each team chat session stays active, and with how many players."""
    c = load_chat_tables(spark, data_dir)
    return chat.session_lifetimes(c.chat_create, c.chat_join, c.chat_leave)


def build_chat_influence(c: ChatTables) -> DataFrame:
    players = chat.vertices(c.chat_create, c.chat_join, c.chat_leave).where("label = 'User'").select(F.col("id").alias("node"))
    follows = cut(chat.followers(chat.edges(c.chat_create, c.chat_join, c.chat_leave)))
    return influence(players, follows.select(F.col("follower").alias("a"), F.col("followed").alias("b"))).withColumnRenamed("node", "user_id")


def chat_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players scored by how strongly they draw others into the team chats they create."""
    return build_chat_influence(load_chat_tables(spark, data_dir))
