"""Streaming rollups end equal to the batch rollup, also after a stop and a replayed batch."""

import datetime as dt
import random
import tempfile
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playerpulse.operators import rollups
from playerpulse.plans.profile import profile_of
from playerpulse.plans.teams import team_click_totals
from playerpulse.sources.store import TableStore
from playerpulse.streaming import chat as chat_stream
from playerpulse.streaming import profile as profile_stream
from playerpulse.streaming import threshold
from playerpulse.streaming.rollups import newest_rows, stream_rollup, upsert

GAME_SCHEMA = pa.schema([
    ("click_id", pa.int64()), ("click_ts", pa.timestamp("us", tz="UTC")), ("user_id", pa.int64()),
    ("user_session_id", pa.int64()), ("is_hit", pa.int32()), ("team_id", pa.int64()), ("team_level", pa.int32()),
])


def _chunks(n_chunks=4, rows=400, seed=9):
    rng = random.Random(seed)
    t0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    data = []
    for i in range(rows):
        user = None if i % 97 == 0 else (7 if rng.random() < 0.3 else rng.randint(1, 40))
        hit = None if i % 53 == 0 else rng.randint(0, 1)
        data.append((i, t0 + dt.timedelta(minutes=i), user, i // 5, hit, 1, 1))
    data += data[:10]  # repeated rows count again, as in the batch rollup
    size = len(data) // n_chunks + 1
    return [data[i:i + size] for i in range(0, len(data), size)]


def _write(folder, i, rows):
    cols = list(zip(*rows))
    table = pa.table({f.name: pa.array(c, f.type) for f, c in zip(GAME_SCHEMA, cols)}, schema=GAME_SCHEMA)
    pq.write_table(table, f"{folder}/part-{i:05d}.parquet")


def _batch(spark, chunks):
    rows = [r for c in chunks for r in c]
    df = spark.createDataFrame(rows, "click_id long, click_ts timestamp, user_id long, user_session_id long, "
                                     "is_hit int, team_id long, team_level int")
    return sorted(map(tuple, rollups.game_rollup(df).collect()), key=str)


def test_stream_equals_batch_after_resume_and_replay(spark, scratch, monkeypatch):
    base = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    src = f"{base}/src"
    import os
    os.makedirs(src)
    chunks = _chunks()
    store = TableStore(spark, f"{base}/tables")
    ckpt = f"{base}/checkpoint"
    for i, c in enumerate(chunks[:2]):
        _write(src, i, c)
    first = stream_rollup(spark, "game_clicks", src, store, ckpt)
    assert sorted(map(tuple, first.collect()), key=str) == _batch(spark, chunks[:2])

    # Stop right after the sink committed a batch, before the stream recorded it as done.
    for i, c in enumerate(chunks[2:], start=2):
        _write(src, i, c)
    with stopped_after_a_part(monkeypatch) as stopped:
        with pytest.raises(Exception, match="made-up stop"):
            stream_rollup(spark, "game_clicks", src, store, ckpt)
    assert stopped
    final = stream_rollup(spark, "game_clicks", src, store, ckpt)
    assert sorted(map(tuple, final.collect()), key=str) == _batch(spark, chunks)


@pytest.mark.parametrize("job, table", [("profile", profile_stream.PROFILE_TABLE), ("teams", profile_stream.PROFILE_TABLE), ("threshold", threshold.ROLLUP)])
def test_profile_totals_and_threshold_resume_after_a_stop(spark, sf001, scratch, monkeypatch, job, table):
    base = tempfile.mkdtemp(prefix=f"{job}-", dir=scratch)
    store, folders = TableStore(spark, f"{base}/tables"), {}
    for log in profile_stream.LOGS:
        folders[log] = f"{base}/{log}"
        spark.read.parquet(f"{sf001}/{log}.parquet").repartition(2).write.parquet(folders[log])
    run = {
        "profile": lambda: profile_stream.stream_profile(spark, sf001, folders, store, f"{base}/checkpoint"),
        "teams": lambda: profile_stream.stream_team_click_totals(spark, sf001, folders, store, f"{base}/checkpoint"),
        "threshold": lambda: threshold.stream_hit_rate_threshold(spark, folders["game_clicks"], store, f"{base}/checkpoint"),
    }[job]
    with stopped_after_a_part(monkeypatch, table, part=1) as stopped:
        with pytest.raises(Exception, match="made-up stop"):
            run()
    assert stopped
    expected = {"profile": lambda: profile_of(spark, sf001), "teams": lambda: team_click_totals(spark, sf001),
                "threshold": lambda: threshold.derive_threshold(rollups.game_rollup(spark.read.parquet(f"{sf001}/game_clicks.parquet")))}[job]()
    assert sorted(map(_rounded, run().collect())) == sorted(map(_rounded, expected.collect()))


def test_a_batch_joins_its_players_once(spark, sf001, scratch, monkeypatch):
    stream = profile_stream.ProfileStream(spark, sf001, TableStore(spark, tempfile.mkdtemp(prefix="joins-", dir=scratch)))
    logs = [spark.read.parquet(f"{sf001}/{log}.parquet") for log in profile_stream.LOGS]
    measures = rollups.tagged_logs(*logs).groupBy("user_id").agg(*rollups.log_measures())
    plans = []
    monkeypatch.setattr(stream, "put", lambda rows, number: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()))
    stream.apply(measures, 0)
    assert [plan.count("Join ") for plan in plans] == [1]


def _rounded(row):
    return str([round(v, 9) if isinstance(v, float) else v for v in row])


def test_stored_rows_grow_with_players_not_with_batches(spark, scratch):
    store = TableStore(spark, tempfile.mkdtemp(prefix="upserts-", dir=scratch))
    players = spark.range(2000).selectExpr("id AS user_id")
    for batch in range(9):
        # The first batch has every player, two rows of player 7 among them; later ones leave out the first 100.
        touched = players.union(players.where("user_id = 7")) if batch == 0 else players.where("user_id >= 100")
        rows = touched.selectExpr("user_id", f"user_id * 10 + {batch} AS clicks")
        for _ in range(2):  # a replayed batch changes nothing
            upsert(store, "rows", rows, batch)
        assert store.read_parts("rows").count() <= 4 * 2001
    found = sorted(map(tuple, newest_rows(store, "rows", rows.schema).collect()))
    assert found == sorted([(7, 70)] + [(i, i * 10 + (8 if i >= 100 else 0)) for i in range(2000)])


@contextmanager
def stopped_after_a_part(monkeypatch, table=None, part=None):
    """The sink stops right after a part is written, before the stream records the batch as done."""
    original, stopped = TableStore.append, []

    def append(self, name, df, batch):
        original(self, name, df, batch)
        if not stopped and table in (None, name) and part in (None, batch):
            stopped.append(batch)
            raise RuntimeError("made-up stop after the sink write")

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "append", append)
        yield stopped


def test_chat_batch_replayed_after_a_stop_adds_nothing_twice(spark, scratch, monkeypatch):
    # Made-up chat rows, one of them malformed.
    rows = [("chat_create", "1", "9", "100", "t1"), ("chat_join", "2", None, "100", "t2"), ("chat_leave", "x", None, "100", "t3")]
    batch = spark.createDataFrame(rows, "source string, user_id string, team_id string, chat_session_id string, ts string")
    store = TableStore(spark, tempfile.mkdtemp(prefix="chat-", dir=scratch))
    original = TableStore.append

    def stop_after_vertices(self, name, df, number):
        original(self, name, df, number)
        if name == chat_stream.VERTICES:
            raise RuntimeError("made-up stop between two tables")

    monkeypatch.setattr(TableStore, "append", stop_after_vertices)
    with pytest.raises(RuntimeError):
        chat_stream.apply_batch(store, batch, 0)
    monkeypatch.setattr(TableStore, "append", original)
    for number in (0, 0, 1):
        chat_stream.apply_batch(store, batch.where("source <> 'chat_leave'") if number else batch, number)
    stored = (chat_stream.stored_vertices, chat_stream.stored_edges, chat_stream.stored_rejects)
    assert [table(spark, store).count() for table in stored] == [4, 3, 1]
