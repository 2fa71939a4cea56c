"""The chat graph on a worked example, id parsing and idempotent reloads."""

import pytest

from playerpulse.functions.expressions import id_from_text
from playerpulse.operators import chat
from playerpulse.plans.chat import merge_new
from playerpulse.sources.store import TableStore

from .frames import frame


@pytest.fixture(scope="module")
def logs(spark):
    create = frame(spark, "chat_create", [("1", "28", "100", "t1"), ("1", "28", "100", "t1"),
                                          ("2", "28", "100", "t2"), ("3", "5", "101", "t3")],
                   ["user_id", "team_id", "chat_session_id", "ts"])
    join = frame(spark, "chat_join", [("4", "100", "t4"), ("4", "100", "t4"), ("4", "100", "t5"), ("28", "102", "t6")],
                 ["user_id", "chat_session_id", "ts"])
    leave = frame(spark, "chat_leave", [("4", "100", "t7")], ["user_id", "chat_session_id", "ts"])
    return create, join, leave


def test_vertices_and_edges(logs):
    v = chat.vertices(*logs)
    counts = {r["label"]: r["count"] for r in v.groupBy("label").count().collect()}
    assert counts == {"User": 5, "Team": 2, "TeamChatSession": 3}
    e = {r["edge_type"]: r["count"] for r in chat.edges(*logs).groupBy("edge_type").count().collect()}
    assert e == {"CreatesSession": 3, "OwnedBy": 3, "Join": 3, "Leaves": 1}


def test_paths_multiply_creations_and_ownerships(spark, logs):
    wanted = spark.createDataFrame([(28,)], "team_id bigint")
    assert chat.paths(logs[0], wanted).count() == 4


def test_id_text_parsing(spark):
    # Made-up id texts in the forms the chat exports use, valid and broken.
    texts = [" 12 ", "12.0", "-3.7", "+5", "14o", "", None, "1.2.3", "\t7\t"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(id_from_text("t")).collect()]
    assert got == [12, 12, -3, 5, None, None, None, None, 7]


def test_rejects_reasons(spark):
    create = frame(spark, "chat_create", [("1", "2", "3", "t"), ("1", "x", "3", "t"), ("1", "2", "3", ""),
                                          ("1", "2", "3", None), ("", "2", "3", None)],
                   ["user_id", "team_id", "chat_session_id", "ts"])
    empty = frame(spark, "chat_join", [], ["user_id"])
    got = sorted(r["reason"] for r in chat.all_rejects(create, empty, frame(spark, "chat_leave", [], ["user_id"])).collect())
    assert got == ["bad_id", "bad_id", "missing_ts", "missing_ts"]


def test_reload_adds_nothing(spark, scratch, logs):
    store = TableStore(spark, f"{scratch}/graph-reload")
    keys = ["edge_type", "src_id", "dst_id", "ts"]
    first = merge_new(store, "edges", chat.edges(*logs), keys).count()
    second = merge_new(store, "edges", chat.edges(*logs), keys).count()
    assert store.next_part("edges") == 1
    half = merge_new(store, "edges", chat.edges(logs[0], logs[1].limit(0), logs[2]), keys).count()
    assert first == second == half == 10


def test_a_later_load_appends_only_what_is_new(spark, scratch, logs):
    store, keys = TableStore(spark, f"{scratch}/graph-growth"), ["label", "id"]
    some = merge_new(store, "vertices", chat.vertices(logs[0], logs[1].limit(0), logs[2].limit(0)), keys).count()
    every = merge_new(store, "vertices", chat.vertices(*logs), keys)
    assert (some, every.count(), every.distinct().count(), store.next_part("vertices")) == (7, 10, 10, 2)


def test_session_lifetimes_ignore_times_that_do_not_exist(spark):
    create = frame(spark, "chat_create", [("1", "9", "100", "2025-03-01 00:00:10"), ("1", "9", "101", "2025-02-30 00:00:00")],
                   ["user_id", "team_id", "chat_session_id", "ts"])
    join = frame(spark, "chat_join", [("2", "100", "2025-03-01 00:01:00"), ("2", "102", "2025-03-01 00:01:00")], ["user_id", "chat_session_id", "ts"])
    leave = frame(spark, "chat_leave", [("2", "100", "2025-03-01 00:00:00"), ("3", "100", "soon")], ["user_id", "chat_session_id", "ts"])
    rows = {r.chat_session_id: r for r in chat.session_lifetimes(create, join, leave).collect()}
    assert set(rows) == {100, 102} and (rows[100].participants, rows[100].active_seconds) == (2, -10)
    assert (rows[102].created_at, rows[102].active_seconds, rows[102].participants) == (None, None, 1)
