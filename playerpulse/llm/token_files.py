"""Token ids in compact binary segments: patched frame of reference.

Ids are stored in blocks of 128. A block keeps its smallest id, and the differences to it packed at a
width that most of them fit; the few that do not are listed as exceptions. An index of block starts
lets a reader decode any block alone.

A segment is one binary value, laid out little-endian:

    uint32   documents, blocks, exceptions; uint64 ids
    uint32   ids of each document
    uint32   smallest id of each block;      uint8 width of each block
    uint32   first packed word of each block; uint32 first exception of each block
    uint64   packed words
    uint8    place of each exception in its block; uint32 its difference

Segments travel in Parquet files, so any file system that Spark reaches can hold them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.llm.shared import map_arrow
from playerpulse.llm.tokens import encoder, tokenizer_file
from playerpulse.llm.words import chunks
from playerpulse.session import shared_folder

BLOCK = 128
#: Share of a block's differences that must fit the packed width.
FITTING = 0.9
#: Bytes of text behind one segment.
SEGMENT_BYTES = 8_000_000


def _steps(width: int) -> Iterator[tuple[int, int, int]]:
    """Place in the block, word and shift of each packed difference."""
    return ((i, i * width // 64, i * width % 64) for i in range(BLOCK))


def encode_segment(ids: np.ndarray, lengths: np.ndarray) -> bytes:
    """The segment of documents with these ``lengths``, whose ids stand end to end in ``ids``."""
    count = -(-len(ids) // BLOCK)
    padded = np.concatenate([ids, np.repeat(ids[-1:], count * BLOCK - len(ids))]).reshape(count, BLOCK).astype(np.uint64)
    base = padded.min(axis=1) if count else np.zeros(0, dtype=np.uint64)
    over = padded - base[:, None]
    most = np.sort(over, axis=1)[:, int(BLOCK * FITTING) - 1] if count else base
    width = np.ceil(np.log2(most + 1.0)).astype(np.int64)
    block, place = np.nonzero(over >> width[:, None].astype(np.uint64))
    exceptions = over[block, place]
    over &= ((np.uint64(1) << width.astype(np.uint64)) - np.uint64(1))[:, None]
    begin = np.cumsum(2 * width) - 2 * width
    packed = np.zeros(int(2 * width.sum()), dtype="<u8")
    for w in np.unique(width[width > 0]).tolist():
        some = np.flatnonzero(width == w)
        words = np.zeros((2 * w + 1, len(some)), dtype=np.uint64)
        columns = np.ascontiguousarray(over[some].T)
        for i, word, shift in _steps(w):
            words[word] |= columns[i] << np.uint64(shift)
            if shift + w > 64:
                words[word + 1] |= columns[i] >> np.uint64(64 - shift)
        packed[begin[some][:, None] + np.arange(2 * w)] = words[:-1].T
    return b"".join([
        np.array([len(lengths), count, len(exceptions)], dtype="<u4").tobytes(), np.array([len(ids)], dtype="<u8").tobytes(),
        lengths.astype("<u4").tobytes(), base.astype("<u4").tobytes(), width.astype("u1").tobytes(), begin.astype("<u4").tobytes(),
        np.searchsorted(block, np.arange(count)).astype("<u4").tobytes(), packed.tobytes(), place.astype("u1").tobytes(), exceptions.astype("<u4").tobytes()])


class Segment:
    """Reads a segment, whole or block by block."""

    def __init__(self, data: bytes):
        documents, count, patched = np.frombuffer(data, "<u4", 3).tolist()
        self.size = int(np.frombuffer(data, "<u8", 1, 12)[0])
        at = 20

        def take(kind: str, n: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(data, kind, n, at)
            at += out.nbytes
            return out

        self.lengths, self.base, self.width = take("<u4", documents), take("<u4", count), take("u1", count).astype(np.int64)
        self.begin, self.first = take("<u4", count).astype(np.int64), np.append(take("<u4", count), patched).astype(np.int64)
        self.packed, self.place, self.exceptions = take("<u8", int(2 * self.width.sum())), take("u1", patched), take("<u4", patched)

    def blocks(self, wanted: np.ndarray) -> np.ndarray:
        """The ids of the ``wanted`` blocks, one row each."""
        out = np.zeros((BLOCK, len(wanted)), dtype=np.uint64)
        for w in np.unique(self.width[wanted]).tolist():
            some = np.flatnonzero(self.width[wanted] == w)
            if w:
                words = np.ascontiguousarray(self.packed[self.begin[wanted[some]][:, None] + np.arange(2 * w)].T)
                for i, word, shift in _steps(w):
                    value = words[word] >> np.uint64(shift)
                    if shift + w > 64:
                        value |= words[word + 1] << np.uint64(64 - shift)
                    out[i, some] = value & np.uint64((1 << w) - 1)
        each = np.diff(self.first)[wanted]
        listed = np.repeat(self.first[wanted] - np.cumsum(each) + each, each) + np.arange(each.sum())
        out[self.place[listed], np.repeat(np.arange(len(wanted)), each)] = self.exceptions[listed]
        return (out.T + self.base[wanted][:, None]).astype("<u4")

    def ids(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """The ids from ``start`` to ``end``, reading only the blocks that hold them."""
        end = self.size if end is None else end
        first = start // BLOCK
        return self.blocks(np.arange(first, -(-end // BLOCK))).ravel()[start - first * BLOCK : end - first * BLOCK]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode ``docs (doc_id, text)`` into segments under ``path``, in ascending order of ``doc_id`` over the
    numbered parts, then the segments of a part. Each document ends with ``end_id``. Null texts count as
    empty; documents without an id come first, repeated ids stand side by side."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_id, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in chunks(batch, most=SEGMENT_BYTES):
                ids, sizes = encoder(tokenizer).encode(part.column("text"))
                ids = np.insert(ids, np.cumsum(sizes), np.uint32(end_id))
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part_id]), "before": pa.array([before]), "n_ids": pa.array([len(ids)]),
                    "doc_ids": pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())), "segment": pa.array([encode_segment(ids, sizes + 1)], pa.binary())})
                before += len(ids)

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, "part long, before long, n_ids long, doc_ids array<long>, segment binary").write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every stored document; ``start`` counts the ids of all documents
    before it, ``ids`` are little-endian unsigned 32-bit."""
    stored = spark.read.parquet(path)
    totals = sorted(stored.groupBy("part").agg(F.sum("n_ids")).collect())
    begins = dict(zip([part for part, _ in totals], np.cumsum([0, *(n for _, n in totals)]).tolist()))

    def documents(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part, before, doc_ids, data in zip(*(batch.column(c) for c in ("part", "before", "doc_ids", "segment"))):
            segment = Segment(data.as_py())
            sizes = segment.lengths.astype(np.int64)
            ends = np.cumsum(sizes)
            offsets = pa.array(np.append(0, 4 * ends), pa.int64())
            ids = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, offsets.buffers()[1], pa.py_buffer(segment.ids().tobytes())])
            yield pa.RecordBatch.from_arrays(
                [doc_ids.values, pa.array(begins[part.as_py()] + before.as_py() + ends - sizes), pa.array(sizes), ids.cast(pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])

    return map_arrow(stored, documents, "doc_id long, start long, n_tokens long, ids binary")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` written as token segments and read back: place, length and checksum of each."""
    path = f"{shared_folder(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_file("word_bpe_49k.json"))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
