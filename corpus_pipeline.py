"""A training corpus from raw documents: filter, deduplicate, decontaminate, mask secrets, pack.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is stored and read again
as the next stage's ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from playerpulse.llm.decontamination import without_benchmark
from playerpulse.llm.ngram_join import without_near_duplicates
from playerpulse.llm.packing import pack_documents
from playerpulse.llm.quality import good_documents
from playerpulse.llm.secrets import without_secrets
from playerpulse.session import shared_folder


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the quality filter."""
    return good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates (five-word sequences, similarity 0.8)."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask live secrets in the texts."""
    return without_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and place their pieces in sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("secret scans", secrets),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; what each returns is written under the shared folder."""
    folder = f"{shared_folder(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
