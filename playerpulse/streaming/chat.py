"""The team chat graph merged as the chat logs stream in.

The three text logs are unioned into one stream tagged by source. Each micro-batch splits
its rows back by source, quarantines rejected rows, and adds to the stored vertex and edge
tables only the vertices and edges not yet present. All three tables are append-only, one
part per batch number, so a replayed batch is skipped and nothing is ever duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.operators import chat
from playerpulse.session import cut
from playerpulse.sources.store import TableStore
from playerpulse.streaming.common import FILES_PER_BATCH, log_stream, materialise, run_to_end

VERTICES, EDGES, REJECTS = "streaming_chat_vertices", "streaming_chat_edges", "streaming_chat_rejects"
VERTEX_KEYS = ["label", "id"]
EDGE_KEYS = ["edge_type", "src_id", "dst_id", "ts"]
REJECT_SCHEMA = "source string, user_id string, team_id string, chat_session_id string, ts string, reason string"


def _new_only(store: TableStore, name: str, rows: DataFrame, keys: list[str]) -> DataFrame:
    existing = store.read_parts(name)
    return rows if existing is None else chat.missing_from(existing, cut(rows), keys)


def apply_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    rows = materialise(batch)
    create = rows.where(F.col("source") == "chat_create").select("user_id", "team_id", "chat_session_id", "ts")
    join = rows.where(F.col("source") == "chat_join").select("user_id", "chat_session_id", "ts")
    leave = rows.where(F.col("source") == "chat_leave").select("user_id", "chat_session_id", "ts")
    store.append(REJECTS, chat.all_rejects(create, join, leave), batch_id)
    store.append(VERTICES, _new_only(store, VERTICES, chat.vertices(create, join, leave), VERTEX_KEYS), batch_id)
    store.append(EDGES, _new_only(store, EDGES, chat.edges(create, join, leave), EDGE_KEYS), batch_id)
    rows.unpersist()


def stream_chat_graph(spark: SparkSession, source_folders: dict[str, str], store: TableStore, checkpoint: str,
                      files_per_batch: int = FILES_PER_BATCH) -> None:
    """Consume every file now in the three chat-log folders into the stored graph."""
    parts = []
    for name in chat.ID_COLUMNS:
        s = log_stream(spark, source_folders[name], name, files_per_batch)
        if "team_id" not in s.columns:
            s = s.withColumn("team_id", F.lit(None).cast("string"))
        parts.append(s.select(F.lit(name).alias("source"), "user_id", "team_id", "chat_session_id", "ts"))
    unioned = parts[0].unionByName(parts[1]).unionByName(parts[2])
    query = (
        unioned.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: apply_batch(store, df, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def stored_edges(spark: SparkSession, store: TableStore) -> DataFrame:
    found = store.read_parts(EDGES)
    return found if found is not None else spark.createDataFrame([], chat.EDGE_SCHEMA)


def stored_vertices(spark: SparkSession, store: TableStore) -> DataFrame:
    found = store.read_parts(VERTICES)
    return found if found is not None else spark.createDataFrame([], "label string, id bigint")


def stored_rejects(spark: SparkSession, store: TableStore) -> DataFrame:
    found = store.read_parts(REJECTS)
    return found if found is not None else spark.createDataFrame([], REJECT_SCHEMA)
