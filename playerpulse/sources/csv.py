"""Reading the telemetry when it arrives as CSV exports instead of Parquet.

Headed exports may pad their column names with spaces; values equal to a null token become
missing before the text is cast to the declared type, and a text that is no value of that type fails
the job. Headerless exports, such as the chat logs, are read positionally as text. Quoted values may
hold commas, quotes and line breaks, so one task reads a whole file. The click logs, by far the largest
exports, have no free text and are split among many tasks.

``import_csv`` turns a folder of exports into one that every job takes as its ``data_dir``.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerpulse.operators.cleaning import drop_columns_matching
from playerpulse.sources.schemas import CHAT_INPUTS, PROFILE_INPUTS, SCHEMAS
from playerpulse.sources.tables import SchemaMismatch, read_table, table_path

DEFAULT_NULL_TOKENS = ("",)
#: Tools that save a table with its row numbers name their column so.
INDEX_COLUMN = "Unnamed:"
#: Quotes inside a quoted value are doubled.
FORMAT = {"quote": '"', "escape": '"'}
#: Exports without free text: no value can hold a line break, so many tasks share a file.
SPLIT_INPUTS = ("game_clicks", "buy_clicks", "ad_clicks")
#: Room for the rows of one file in a position.
ROWS_PER_FILE = 1 << 33


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip white space around column names; values are untouched."""
    return df.toDF(*[c.strip() for c in df.columns])


def with_file_order(df: DataFrame, name: str) -> DataFrame:
    """``df``, just read from files, with the position of each row in the export as a number: files in the
    order of their names, then rows."""
    files = sorted({unquote(path.rsplit("/", 1)[-1]) for path in df.inputFiles()})
    numbers = df.sparkSession.createDataFrame(list(enumerate(files)), "_file long, _name string")
    # The row number restarts in every partition, which holds whole files.
    row = F.monotonically_increasing_id().bitwiseAND(F.lit(ROWS_PER_FILE - 1))
    placed = df.withColumns({"_name": F.col("_metadata.file_name"), "_row": row})
    return placed.join(numbers, "_name").withColumn(name, F.col("_file") * ROWS_PER_FILE + F.col("_row")).drop("_name", "_file", "_row")


def typed(table: str, field: T.StructField, null_tokens: tuple[str, ...]) -> Column:
    """The text column ``field.name`` as a value of its declared type; unreadable text fails the job."""
    text = F.when(~F.col(field.name).isin(*null_tokens), F.col(field.name)) if null_tokens else F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return text.alias(field.name)
    problem = F.raise_error(F.concat(F.lit(f"{table}: {field.name} is no {field.dataType.simpleString()}: "), text))
    value = text.try_cast(field.dataType)
    return F.when(text.isNotNull() & value.isNull(), problem.cast(field.dataType)).otherwise(value).alias(field.name)


def read_csv_table(
    spark: SparkSession, path: str, schema: T.StructType, null_tokens: tuple[str, ...] = DEFAULT_NULL_TOKENS,
    order_col: str | None = None, multi_line: bool = True,
) -> DataFrame:
    """Read a headed CSV export into the declared schema. Without ``multi_line`` a line break ends a row even
    inside quotes, and Spark splits large files. ``order_col``, which needs ``multi_line``, names a column that the export
    lacks and that gets each row's position in it (for "first row" semantics such as first sessions)."""
    raw = spark.read.options(header=True, multiLine=multi_line, **FORMAT).csv(path)
    raw = drop_columns_matching(trim_headers(raw), INDEX_COLUMN)
    missing = [f.name for f in schema.fields if f.name not in raw.columns and f.name != order_col]
    if missing:
        raise SchemaMismatch(f"{path}: missing column(s) {', '.join(missing)}")
    if order_col:
        raw = with_file_order(raw.drop(order_col), order_col)
    return raw.select(*(F.col(f.name) if f.name == order_col else typed(path, f, null_tokens) for f in schema.fields))


def read_headerless_csv(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Read a CSV without a header as text columns named by position; empty text counts as missing."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = spark.read.schema(schema).options(header=False, multiLine=True, **FORMAT).csv(path)
    return raw.select(*(F.nullif(n, F.lit("")).alias(n) for n in names))


def import_csv(spark: SparkSession, csv_dir: str, data_dir: str) -> None:
    """Load the nine exports ``<table>.csv`` in ``csv_dir`` (files or folders of files) into typed tables
    in ``data_dir``, which must not hold them yet. Sessions get their file order as ``seq``."""
    for name in PROFILE_INPUTS:
        order = "seq" if name == "user_sessions" else None
        read_csv_table(spark, f"{csv_dir}/{name}.csv", SCHEMAS[name], order_col=order, multi_line=name not in SPLIT_INPUTS).write.parquet(table_path(data_dir, name))
    for name in CHAT_INPUTS:
        read_headerless_csv(spark, f"{csv_dir}/{name}.csv", SCHEMAS[name].names).write.parquet(table_path(data_dir, name))


def column_totals(df: DataFrame, table: str) -> DataFrame:
    """``table_name, column_name, rows, nulls, total`` of every column of ``df``, to compare two copies of a table:
    numbers are summed as they are, texts by length, dates as days and times as seconds since 1970."""
    measures = {"string": F.length, "date": F.unix_date, "timestamp": lambda c: F.unix_micros(c) / 1_000_000}

    def figures(name: str, kind: str) -> Column:
        value = measures.get(kind, lambda c: c)(F.col(name)).cast("double")
        return F.struct(F.lit(name).alias("column_name"), F.count("*").alias("rows"), F.count_if(F.col(name).isNull()).alias("nulls"), F.sum(value).alias("total"))

    return df.agg(F.array(*(figures(*column) for column in df.dtypes)).alias("x")).select(F.lit(table).alias("table_name"), F.inline("x"))


def import_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, missing values and totals of every column that ``import_csv`` loaded from the exports."""
    parts = [column_totals(read_table(spark, data_dir, name), name) for name in (*PROFILE_INPUTS, *CHAT_INPUTS)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.where("not (table_name = 'user_sessions' and column_name = 'seq')")
