"""Packing tokenised documents into training sequences by length patterns.

Documents are cut into pieces no longer than a sequence. The histogram of piece lengths is all that
planning needs: length patterns of up to three pieces that fill a sequence are enumerated, a
non-negative least-squares fit says how often to repeat each, the rounded counts are applied, and the
rest goes best-fit into the gaps and then into new sequences. The plan is a list of runs that tells
every piece, from its length and its rank among pieces of that length, where it goes.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playerpulse.llm.shared import map_arrow
from playerpulse.llm.tokens import encoder, tokenizer_file
from playerpulse.llm.words import chunks
from playerpulse.session import cut

#: Length classes that patterns are made of; a piece counts as the longest of its class.
CLASSES = 256
#: Pieces of one length that are ranked together; a common length is dealt into as many parts as this takes.
RANKED = 1 << 15
#: Bytes of text encoded at once.
TEXT_BYTES = 8_000_000


def patterns(classes: int) -> np.ndarray:
    """One column per multiset of up to three classes that add up to ``classes``: how many pieces of each."""
    made = [(a, b, classes - a - b) for a in range(classes // 3 + 1) for b in range(a, (classes - a) // 2 + 1)]
    out = np.zeros((classes + 1, len(made)))
    for column, parts in enumerate(made):
        np.add.at(out[:, column], list(parts), 1)
    return out[1:]


def non_negative_fit(a: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The x >= 0 with the least squared error of ``a @ x``, by an active set: let in the column that
    lowers the error fastest, solve for the columns let in, and step back where one turns negative."""
    x, inside = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    for _ in range(3 * a.shape[0]):
        pull = a.T @ (wanted - a @ x)
        pull[inside] = -np.inf
        if pull.max(initial=-np.inf) <= 1e-7 * max(1.0, wanted.max()):
            break
        inside[np.argmax(pull)] = True
        while True:
            goal = np.zeros_like(x)
            goal[inside] = np.linalg.lstsq(a[:, inside], wanted, rcond=None)[0]
            low = inside & (goal <= 0)
            if not low.any():
                x = goal
                break
            step = (x[low] / np.maximum(x[low] - goal[low], 1e-12)).min()
            x = x + step * (goal - x)
            inside &= x > 1e-9
            x[~inside] = 0
    return x


class Plan:
    """Where pieces go: per run its length, first rank, first sequence and offset."""

    def __init__(self, counts: np.ndarray):
        """``counts[length]`` pieces of each length, up to the capacity."""
        self.capacity = len(counts) - 1
        self.left, self.taken = counts.copy(), np.zeros_like(counts)
        self.runs: list[tuple[int, int, int, int]] = []
        self.sequences = 0
        #: Groups (first sequence, count) of equally filled sequences by free space.
        self.gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._repeat_patterns()
        self._pack_rest()
        runs = np.array(self.runs, dtype=np.int64).reshape(-1, 4)
        self.table = runs[np.lexsort((runs[:, 1], runs[:, 0]))]

    def _put(self, length: int, first: int, count: int, free: int) -> None:
        """``count`` pieces of ``length`` into the sequences from ``first`` on, which have ``free`` room."""
        self.runs.append((length, int(self.taken[length]), first, self.capacity - free))
        self.taken[length] += count
        self.left[length] -= count

    def _repeat_patterns(self) -> None:
        step = -(-self.capacity // CLASSES)
        classes = self.capacity // step
        of = -(-np.arange(self.capacity + 1) // step)
        held = np.bincount(np.minimum(of, classes), np.where(of <= classes, self.left, 0), classes + 1)[1:]
        columns = patterns(classes)
        times = non_negative_fit(columns, held)
        lengths = [np.flatnonzero((of == c) & (np.arange(self.capacity + 1) > 0)) for c in range(1, classes + 1)]
        for column in np.argsort(-times):
            need = columns[:, column].astype(np.int64)
            repeat = int(min([np.floor(times[column] + 1e-6), *(held[need > 0] // need[need > 0])]))
            if repeat < 1:
                break
            held -= need * repeat
            groups = [(self.sequences, repeat, self.capacity)]
            self.sequences += repeat
            for c in np.repeat(np.arange(classes), need)[::-1]:
                filled = []
                for first, count, free in groups:
                    while count:
                        length = int(lengths[c][self.left[lengths[c]] > 0][-1])
                        some = int(min(count, self.left[length]))
                        self._put(length, first, some, free)
                        filled.append((first, some, free - length))
                        first, count = first + some, count - some
                groups = filled
            for first, count, free in groups:
                self.gaps[free].append((first, count))

    def _pack_rest(self) -> None:
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                free = min((f for f in self.gaps if f >= length), default=None)
                if free is None:
                    each = self.capacity // length
                    count = int(-(-self.left[length] // each))
                    self.gaps[self.capacity].append((self.sequences, count))
                    self.sequences += count
                    continue
                first, count = self.gaps[free].pop()
                some = int(min(count, self.left[length]))
                self._put(length, first, some, free)
                self.gaps[free - length].append((first, some))
                if count > some:
                    self.gaps[free].append((first + some, count - some))
                if not self.gaps[free]:
                    del self.gaps[free]

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks."""
        key = self.table[:, 0] << 44 | self.table[:, 1]
        run = self.table[np.searchsorted(key, length << 44 | rank, side="right") - 1]
        return run[:, 2] + rank - run[:, 1], run[:, 3]


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, ids`` of every piece, the ids little-endian and
    unsigned: 16-bit where all fit, else 32-bit. A document is its tokens and ``end_id``; one longer than ``capacity`` is cut into full pieces
    behind a first piece that takes the remainder. Null counts as empty."""

    def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in chunks(batch, most=TEXT_BYTES):
            ids, sizes = encoder(tokenizer).encode(part.column("text"))
            ends = np.cumsum(sizes)
            total = sizes + 1
            count = -(-total // capacity)
            row = np.repeat(np.arange(part.num_rows), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            first = total - (count - 1) * capacity
            start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
            length = np.where(piece == 0, first[row], capacity)
            ids = np.insert(ids, ends, np.uint32(end_id)).astype("<u4")
            begin = (ends - sizes + np.arange(len(sizes)))[row] + start
            raw = memoryview(ids.tobytes())
            held = [raw[4 * a : 4 * b] for a, b in zip(begin.tolist(), (begin + length).tolist())]
            short = ids.astype("<u2") if ids.max() < 1 << 16 else ids
            stored = [short[a:b].tobytes() for a, b in zip(begin.tolist(), (begin + length).tolist())]
            columns = {"doc_id": part.column("doc_id").take(pa.array(row)), "piece": pa.array(piece, pa.int32()), "start": pa.array(start),
                       "length": pa.array(length), "ids_crc32": pa.array([zlib.crc32(x) for x in held], pa.int64()), "ids": pa.array(stored, pa.binary())}
            yield pa.RecordBatch.from_pydict(columns)

    return map_arrow(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), pieces,
                     "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: no sequence holds more than ``capacity`` tokens, and
    its pieces follow each other without gaps. ``pieces`` needs the columns of :func:`document_pieces`;
    their ids come out as 32-bit. Repeated rows are packed as often as they occur."""
    pieces = cut(pieces)
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        counts[length] = count
    parts = -(-counts // RANKED)
    first = np.cumsum(parts) - parts

    def known(numbers: np.ndarray) -> Column:
        return F.get(F.expr(f"array({', '.join(map(str, numbers.tolist()))})"), F.col("length").cast("int"))

    # Dealt by row number, since repeated rows agree in everything else.
    pieces = pieces.withColumn("part", known(first) + F.pmod(F.xxhash64(F.monotonically_increasing_id()), known(parts)))
    held = np.zeros(parts.sum(), dtype=np.int64)
    for part, count in pieces.groupBy("part").count().collect():
        held[part] = count
    before = np.cumsum(held) - held - np.repeat(np.cumsum(counts) - counts, parts)
    sent = pieces.sparkSession.sparkContext.broadcast((Plan(counts), before))
    order = Window.partitionBy("part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(order).cast("long") - 1)

    def placed(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        plan, before = sent.value
        length = batch.column("length").to_numpy()
        rank = batch.column("rank").to_numpy() + before[batch.column("part").to_numpy()]
        sequence, offset = plan.place(length, rank)
        ids = [x if len(x) == 4 * n else np.frombuffer(x, "<u2").astype("<u4").tobytes() for x, n in zip(batch.column("ids").to_pylist(), length.tolist())]
        batch = batch.set_column(batch.schema.get_field_index("ids"), "ids", pa.array(ids, pa.binary()))
        kept = batch.select([c for c in batch.schema.names if c not in ("part", "rank")])
        yield kept.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    names = [f for f in pieces.schema.fields if f.name != "part"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in names)
    return map_arrow(ranked, placed, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Every piece of ``docs`` with its token ids and its place in the packed sequences; only ``doc_id`` and
    ``text`` are read. The pieces of a sequence in order of ``offset`` are its tokens. Null and empty texts have
    the end id alone; repeated rows, and rows without an id, are packed each by itself."""
    return pack(document_pieces(docs, tokenizer or tokenizer_file("byte_bpe_50k.json"), capacity), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the pieces of ``documents`` lie in training sequences of 2048 tokens, with a checksum in place of their ids."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("ids")
