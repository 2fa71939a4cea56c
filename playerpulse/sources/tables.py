"""Loading the telemetry tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerpulse.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """An input lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Fail when a declared column is missing from ``found`` or has another type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Read floating-point NaN as a missing value, so comparisons and means skip it."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not doubles:
        return df
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in doubles})


_checked: set[tuple[str, str, int, int]] = set()


def _stamp(spark: SparkSession, path: str) -> tuple[int, int]:
    """Modification time and length of a file or folder, through the Hadoop file system."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    status = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hpath)
    return status.getModificationTime(), status.getLen()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input with its declared schema after checking the stored schema against it.

    Only the file footers are consulted for the check, and a path already checked in this
    application is not checked again until it changes. The scan itself reads just the
    columns a plan uses, with filters pushed into the Parquet reader.
    """
    declared = SCHEMAS[name]
    path = table_path(data_dir, name)
    key = (spark.sparkContext.applicationId, path, *_stamp(spark, path))
    if key not in _checked:
        check_schema(spark.read.parquet(path).schema, declared, name)
        _checked.add(key)
    return nan_to_null(spark.read.schema(declared).parquet(path))


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input with the schema it was stored with, every column included."""
    return spark.read.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class GameTables:
    """The telemetry inputs of one study run."""

    users: DataFrame
    user_sessions: DataFrame
    teams: DataFrame
    buy_clicks: DataFrame
    game_clicks: DataFrame
    ad_clicks: DataFrame


@dataclass(frozen=True)
class ChatTables:
    """The three headerless team chat logs, as text columns."""

    chat_create: DataFrame
    chat_join: DataFrame
    chat_leave: DataFrame


def load_game_tables(spark: SparkSession, data_dir: str) -> GameTables:
    return GameTables(**{
        name: read_table(spark, data_dir, name)
        for name in ("users", "user_sessions", "teams", "buy_clicks", "game_clicks", "ad_clicks")
    })


def load_chat_tables(spark: SparkSession, data_dir: str) -> ChatTables:
    return ChatTables(**{
        name: read_table(spark, data_dir, name)
        for name in ("chat_create", "chat_join", "chat_leave")
    })


def load_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gazetteer")
