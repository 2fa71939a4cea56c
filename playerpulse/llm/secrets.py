"""Credentials in text, told apart by how many owners share them.

Three plain patterns always count as secrets. Looser patterns add candidates, and the corpus decides
about those: the hash of each candidate's value is counted over distinct repositories and owners. A
value that several owners have is a copied example; one that belongs to few is taken for live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.session import cut


VALUE = "[A-Za-z0-9+/_.=-]+"
#: Kind, pattern, group that holds the value, least length of the value.
PLAIN = [
    ("assign", rf"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({VALUE})""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
#: Candidates that need the owners' verdict: other key words before a mixed value, and issuers' prefixes.
LOOSE = [
    ("assign", rf"""(?i)\b(pwd|passphrase|credentials?|access_?key|private_?key|client_?id|bearer)\b["']?\x20*[:=\x20]\x20*["']?((?=[a-z+/_.=-]*[0-9]){VALUE})""", 2, 12),
    ("access", r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_|rk_live_|AIza|hf_)[A-Za-z0-9_-]{16,}", 0, 20),
]
#: A whole PEM private key, from its first line to its last. It needs the owners' verdict too.
PRIVATE_KEY = ("access", r"-----BEGIN [A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----[^-]*+(?:-{1,4}+[^-]++)*+-----END [A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----", 0, 100)
KINDS = ["assign", "access", "hex"]
#: A value found with this many owners or repositories is a copied example.
COPIED = 3
MASK = "[SECRET]"
SPAN = "struct<start:bigint,end:bigint,kind:string,value:bigint,plain:boolean>"


def matches(text: Column, kind: str, pattern: str, group: int, least: int, plain: bool) -> Column:
    """Spans of ``pattern`` in code points: the texts between matches and the matches, added up."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("before"), whole.alias("whole"), value.alias("value"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["before"])
        end = begin + F.length(F.coalesce(x["whole"], F.lit("")))
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), F.xxhash64(x["value"]).alias("value"), F.lit(plain).alias("plain"))
        held = F.when(F.length(x["value"]) >= least, F.array(span)).otherwise(F.array().cast(f"array<{SPAN}>"))
        return F.struct(end.alias("at"), F.concat(state["spans"], held).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(steps, start, step, lambda state: state["spans"])).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def candidate_spans(text: Column) -> Column:
    """All spans of a text by start, then kind: the plain ones, loose ones that touch none of them, and
    private keys, which a plain one may touch (``secret: -----BEGIN``) but does not cover."""
    text = F.coalesce(text, F.lit(""))
    plain = F.concat(*(matches(text, *kind, True) for kind in PLAIN))
    loose = F.concat(*(matches(text, *kind, False) for kind in LOOSE))
    apart = F.filter(loose, lambda x: ~F.exists(plain, lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    rank = F.create_map(*(F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)))
    keyed = F.transform(F.concat(plain, apart, matches(text, *PRIVATE_KEY, False)), lambda x: F.struct(x["start"].alias("by"), rank[x["kind"]].alias("rank"), x["end"].alias("to"), x.alias("span")))
    return F.transform(F.array_sort(keyed), lambda x: x["span"])


def scanned(docs: DataFrame, owner_col: str, repository_col: str) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col(owner_col).alias("owner"), F.col(repository_col).alias("repository"),
        F.xxhash64("doc_id", "text").alias("row"), candidate_spans(F.col("text")).alias("found"))


def value_owners(found: DataFrame) -> DataFrame:
    """``value, owners, repositories``: with how many of each every candidate value occurs. A missing
    owner or repository counts as one of its own."""
    seen = found.where("size(found) > 0").select("owner", "repository", F.explode(F.array_distinct(F.transform("found", lambda x: x["value"]))).alias("value"))
    seen = seen.select("value", F.coalesce("owner", F.lit("")).alias("owner"), F.coalesce("repository", F.lit("")).alias("repository")).distinct()
    return seen.groupBy("value").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))


def copied_values(found: DataFrame) -> DataFrame:
    """``row, copied``: the values in each row that are copied examples."""
    copied = value_owners(found).where(F.greatest("owners", "repositories") >= COPIED).select("value")
    values = found.where("size(found) > 0").select("row", F.explode(F.transform("found", lambda x: x["value"])).alias("value")).distinct()
    return values.join(copied, "value").groupBy("row").agg(F.collect_list("value").alias("copied"))


def live(span: Column) -> Column:
    return ~F.coalesce(F.array_contains("copied", span["value"]), F.lit(False))


def find_secrets(docs: DataFrame, owner_col: str = "source", repository_col: str = "source") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, secrets``, an array of ``start, end, kind, plain, live`` in
    text order; positions count code points, the end is exclusive.

    Plain patterns are reported whoever owns them, loose candidates only when live. Null and empty
    texts hold none. Repeated rows are reported alike. Other columns of ``docs`` are ignored.
    """
    found = cut(scanned(docs, owner_col, repository_col))
    spans = F.transform("found", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"), x["plain"].alias("plain"), live(x).alias("live")))
    return found.join(copied_values(found), "row", "left").select(
        "doc_id", F.filter(spans, lambda x: x["plain"] | x["live"]).alias("secrets"))


def without_secrets(docs: DataFrame, owner_col: str = "source", repository_col: str = "source") -> DataFrame:
    """``docs`` with every live secret in ``text`` replaced by ``[SECRET]`` and ``n_chars``, where there is
    such a column, brought up to date. Copied examples stay. No row is dropped."""
    copied = copied_values(cut(scanned(docs, owner_col, repository_col).where("size(found) > 0")))
    marked = docs.withColumn("__row", F.xxhash64("doc_id", "text")).withColumn("__found", candidate_spans(F.col("text")))
    text = F.col("text")

    def step(state: Column, x: Column) -> Column:
        after = x["start"] >= state["at"]
        added = F.concat(state["out"], F.substring(text, (state["at"] + 1).cast("int"), (x["start"] - state["at"]).cast("int")), F.lit(MASK))
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"), F.when(after, added).otherwise(state["out"]).alias("out"))

    masked = F.aggregate(
        F.filter("__found", live), F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")), step,
        lambda state: F.concat(state["out"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text))))
    changed = marked.where("size(__found) > 0").join(copied.withColumnRenamed("row", "__row"), "__row", "left").withColumn("text", masked)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return marked.where("size(__found) = 0").select(docs.columns).union(changed.select(docs.columns))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every row of ``documents``: counts per plain kind, a digest of the plain spans, all
    spans as text, and how many are live."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    plain = F.filter("secrets", lambda x: x["plain"])
    kinds = F.transform(plain, lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
                        F.size(F.filter("secrets", lambda x: x["live"])).cast("long").alias("n_live"))
