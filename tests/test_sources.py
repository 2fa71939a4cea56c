"""Declared schemas, CSV exports and the table store."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerpulse.sources import schemas
from playerpulse.sources.csv import read_csv_table, read_headerless_csv
from playerpulse.sources.store import TableStore
from playerpulse.sources.tables import SchemaMismatch, check_schema, read_table


def test_every_input_reads_with_its_declared_schema(spark, sf001):
    for name, schema in schemas.SCHEMAS.items():
        assert read_table(spark, sf001, name).schema == schema


def test_missing_or_retyped_column_fails(spark, scratch):
    folder = f"{scratch}/bad-input"
    spark.createDataFrame([(1, "x")], "user_id int, nick string").write.parquet(f"{folder}/users.parquet")
    with pytest.raises(SchemaMismatch) as err:
        read_table(spark, folder, "users")
    assert "user_id is int" in str(err.value) and "missing column signup_ts" in str(err.value)
    with pytest.raises(SchemaMismatch):
        check_schema(schemas.TEAMS, schemas.USERS, "users")


def test_csv_export_with_padded_headers(spark, scratch):
    # A made-up registrations export with padded header names and an empty country.
    path = f"{scratch}/users.csv"
    with open(path, "w") as fh:
        fh.write(" user_id , signup_ts ,nick, twitter,dob,country \n")
        fh.write("1,2025-01-02 03:04:05,Ann,@ann,1990-05-06,NA\n")
        fh.write("2,2025-01-03 00:00:00,Bob,,,\n")
    df = read_csv_table(spark, path, schemas.USERS)
    rows = sorted(df.collect())
    assert df.schema == schemas.USERS
    assert rows[0]["country"] == "NA" and rows[1]["country"] is None and rows[1]["dob"] is None


def test_csv_keeps_text_and_file_order_and_fails_on_unreadable_values(spark, scratch):
    # Made-up exports in two files, with quotes, commas, line breaks and padding in names.
    os.makedirs(f"{scratch}/names.csv")
    names = [' "a", b ', "line\nbreak\r\nend", "\\", "'", "NA", "漢字 🙂", "\\\""]
    for part in range(2):
        with open(f"{scratch}/names.csv/part-{part}.csv", "w", newline="") as fh:
            fh.write("seq_text , n, name\n")
            for i, name in enumerate(names):
                fh.write(f'{part},{i},"{name.replace(chr(34), chr(34) * 2)}"\n')
    schema = T.StructType([T.StructField("seq_text", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("name", T.StringType()), T.StructField("place", T.LongType())])
    rows = read_csv_table(spark, f"{scratch}/names.csv", schema, order_col="place").orderBy("place").collect()
    assert [(r.seq_text, r.n, r.name) for r in rows] == [(str(p), i, name) for p in range(2) for i, name in enumerate(names)]
    wrong = T.StructType([T.StructField("name", T.LongType())])
    with pytest.raises(Exception, match="name is no bigint"):
        read_csv_table(spark, f"{scratch}/names.csv", wrong).collect()


def test_headerless_chat_export(spark, scratch):
    # A made-up chat creation log, headerless as exported.
    path = f"{scratch}/chat.csv"
    with open(path, "w") as fh:
        fh.write(" 12 ,28,100,2025-03-01 00:00:00\n")
    df = read_headerless_csv(spark, path, ["user_id", "team_id", "chat_session_id", "ts"])
    assert df.first()["user_id"] == " 12 "


def test_store_versions_are_atomic_and_idempotent(spark, scratch):
    store = TableStore(spark, f"{scratch}/store-test")
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    assert store.write("t", a) == 0
    assert store.write("t", b) == 1
    assert store.read("t").count() == 2 and store.read("t", 0).count() == 1
    # A version folder without its commit marker is an interrupted write and is ignored.
    os.makedirs(f"{scratch}/store-test/t/v000000000007.interrupted")
    assert store.latest_version("t") == 1
    assert store.write("t", a, version=1) == 1
    assert store.read("t").count() == 2


def test_store_append_parts_skip_replayed_batches(spark, scratch):
    store = TableStore(spark, f"{scratch}/store-parts")
    a = spark.createDataFrame([(1,)], "x int")
    assert store.append("p", a, 0) and not store.append("p", a, 0)
    assert store.append("p", a.withColumn("x", F.lit(2)), 1)
    assert sorted(r["x"] for r in store.read_parts("p").collect()) == [1, 2]


def test_large_click_export_is_read_by_several_tasks(spark, scratch):
    path = f"{scratch}/clicks.csv"
    with open(path, "w") as out:
        out.write("Unnamed: 0, click_id ,click_ts,user_id,user_session_id,is_hit,team_id,team_level\n")
        out.writelines(f"{i},{i},2025-03-01 00:00:00,{i % 9},1,{i % 2},1,1\n" for i in range(60_000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        df = read_csv_table(spark, path, schemas.SCHEMAS["game_clicks"], multi_line=False)
        assert df.rdd.getNumPartitions() > 4
        assert (df.count(), df.select("click_id").distinct().count(), df.agg({"is_hit": "sum"}).first()[0]) == (60_000, 60_000, 30_000)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
