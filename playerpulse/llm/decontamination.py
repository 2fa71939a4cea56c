"""Finding benchmark items inside training documents with a BM25 index and block maxima.

The test items are indexed by word with BM25 weights, scaled so that a passage holding all words of
an item piece scores 1. How rare a word is and how long a piece is on average are counted over the
whole benchmark. Every document is read as overlapping passages. The index lists, for every word, the blocks of
item pieces that hold it with the word's largest weight in each. The lists of the commonest words are never read:
a block is skipped for a passage unless its maxima reach the threshold less what those words can add. The others
are scored exactly. A benchmark of more than about 130,000 pieces is indexed in parts, and the
documents are searched once for each. What is retrieved is then
checked word order and all: both the question and the answer of the item must occur in the document.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.llm.shared import map_arrow
from playerpulse.llm.words import PUNCTUATION, Words, chunks, runs, words_of
from playerpulse.session import cut

#: Words in half a passage. Items are indexed in pieces no longer than this, so each lies within one passage.
HALF = 32
#: Item pieces whose word maxima are kept together, at least.
BLOCK = 4
#: Blocks in a part of the index, at most; a larger part has larger blocks.
BLOCKS = 4096
#: Share of an item piece's weight whose words need no list of their own.
COMMON = 0.2
#: Sums held at once while passages are compared with blocks.
CELLS = 1 << 20
#: Item pieces in one part of the index, of ``HALF`` words each: about 50 MB.
PIECES = 1 << 17
#: Least share of an item piece's BM25 weight that a passage must hold.
SCORE = 0.6
#: Least share of the question's and of the answer's word triples that the document must hold.
OVERLAP = 0.6
K1, B = 1.2, 0.75


@dataclass
class ItemIndex:
    """Words and weights of item pieces, piece after piece; ``starts`` has where each begins, and the end."""

    ids: list[int]
    words: np.ndarray
    code: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    item_of: np.ndarray
    question: list[np.ndarray]
    answer: list[np.ndarray]

    @cached_property
    def block(self) -> int:
        """Pieces in a block."""
        return max(BLOCK, -(-len(self.item_of) // BLOCKS))

    @cached_property
    def lists(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The inverted index: where the list of every word begins, and its blocks with the largest weight in each.

        A piece is left out of the lists of its most common words, as long as these weigh ``COMMON`` together at most."""
        piece = np.repeat(np.arange(len(self.item_of)), np.diff(self.starts))
        order = np.lexsort((self.weights, piece))
        total = np.cumsum(self.weights[order], dtype=np.float64)
        rare = order[total - np.append(0, total)[self.starts[:-1]][piece] > COMMON]
        cell, place = np.unique(self.code[rare].astype(np.int64) * len(self.item_of) + piece[rare] // self.block, return_inverse=True)
        largest = np.zeros(len(cell))
        np.maximum.at(largest, place, self.weights[rare])
        begins = np.searchsorted(cell, np.arange(len(self.words) + 2) * len(self.item_of))
        return begins, cell % len(self.item_of), largest


def held_share(part: np.ndarray, text: np.ndarray) -> float:
    """Share of the word triples of ``part`` that ``text`` holds; 1 when ``part`` has no words."""
    n = min(3, len(part))
    return float(np.isin(runs(part, n), runs(text, n)).mean()) if n else 1.0


def postings(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Piece, word and number of occurrences for every word of every piece of an item, and the piece lengths."""
    piece = np.arange(len(words)) * -(-len(words) // HALF) // len(words)
    vocabulary, code = np.unique(words, return_inverse=True)
    cell, times = np.unique(piece * len(vocabulary) + code, return_counts=True)
    return cell // len(vocabulary), vocabulary[cell % len(vocabulary)], times, np.bincount(piece)


def item_words(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``item_id, question, pieces, words, held`` of every item that has words: how many words are the
    question, all words, and the distinct words of each piece. The last sentence counts as the answer
    (the last third of the words when there is one sentence)."""

    def read(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in chunks(batch):
            found, rows = words_of(part.column("text"), between=PUNCTUATION), []
            for row in np.unique(found.row):
                begin, end = np.searchsorted(found.row, [row, row + 1])
                own = found.hash[begin:end]
                gaps = [found.data[a:b].tobytes() for a, b in zip(found.end[begin : end - 1], found.start[begin + 1 : end])]
                breaks = [i + 1 for i, gap in enumerate(gaps) if any(mark in gap for mark in (b".", b"?", b"!"))]
                _, held, _, lengths = postings(own)
                rows.append((part.column("item_id")[int(row)].as_py(), breaks[-1] if breaks else len(own) - len(own) // 3, len(lengths), own.view(np.int64), held.view(np.int64)))
            if rows:
                kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], ["item_id", "question", "pieces", "words", "held"])

    return map_arrow(benchmark.select(F.col(id_col).cast("long").alias("item_id"), F.col(text_col).alias("text")), read,
                     "item_id long, question long, pieces long, words array<long>, held array<long>")


def build_index(items: list[dict], pieces: int, mean: float) -> ItemIndex:
    """An index of ``items``, weighted by the ``pieces`` and their ``mean`` length in the whole benchmark."""
    words, weights, sizes, item_of, question, answer = [], [], [], [], [], []
    for number, item in enumerate(items):
        own = np.array(item["words"], dtype=np.int64).view(np.uint64)
        at, word, times, lengths = postings(own)
        known = np.array(item["known"], dtype=np.int64).view(np.uint64)
        order = np.argsort(known)
        holders = np.array(item["holders"])[order][np.searchsorted(known[order], word)]
        weight = np.log1p((pieces - holders + 0.5) / (holders + 0.5)) * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[at] / mean))
        words.append(word)
        weights.append(weight / np.bincount(at, weight)[at])
        sizes.append(np.bincount(at))
        item_of.append(np.full(len(lengths), number))
        question.append(own[: item["question"]])
        answer.append(own[item["question"] :])
    vocabulary, code = np.unique(np.concatenate(words), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
    return ItemIndex([item["item_id"] for item in items], vocabulary, code.astype(np.int32), np.concatenate(weights).astype(np.float32), starts,
                     np.concatenate(item_of), question, answer)


def retrieve(found: Words, index: ItemIndex) -> Iterator[tuple[int, int, float]]:
    """``(row, item, score)`` for every passage and item piece that reach ``SCORE``."""
    if not len(found.hash):
        return
    at = np.minimum(np.searchsorted(index.words, found.hash), len(index.words) - 1)
    code = np.where(index.words[at] == found.hash, at, len(index.words))
    place = np.arange(len(code)) - np.searchsorted(found.row, found.row)
    begins = np.flatnonzero(place % HALF == 0)
    ends = np.append(begins[1:], len(code))
    row = found.row[begins]
    held = np.zeros(len(index.words) + 1, dtype=bool)
    (lists, blocks, largest), count = index.lists, -(-len(index.item_of) // index.block)
    # Each half passage looks up a word once.
    half_of = np.repeat(np.arange(len(begins)), ends - begins)
    known = np.unique(half_of * (len(index.words) + 1) + code)
    half_of, word = known // (len(index.words) + 1), known % (len(index.words) + 1)
    step = max(1, CELLS // count)
    for first in range(0, len(begins), step):
        last = min(first + step + 1, len(begins))
        inside = slice(*np.searchsorted(half_of, [first, last]))
        size = lists[word[inside] + 1] - lists[word[inside]]
        at = np.repeat(lists[word[inside]] - np.cumsum(size) + size, size) + np.arange(size.sum())
        cell = np.repeat(half_of[inside] - first, size) * count + blocks[at]
        bound = np.bincount(cell, largest[at], (last - first) * count).reshape(-1, count)
        paired = np.append(row[first : last - 1] == row[first + 1 : last], False)
        bound[:-1] += np.where(paired[:-1, None], bound[1:], 0)
        for half, block in zip(*np.nonzero(bound[: min(step, last - first)] >= SCORE - COMMON - 1e-6)):
            window = code[begins[first + half] : ends[first + half + paired[half]]]
            starts = index.starts[block * index.block : (block + 1) * index.block + 1]
            inside = slice(starts[0], starts[-1])
            held[window] = True
            scores = np.add.reduceat(index.weights[inside] * held[index.code[inside]], starts[:-1] - starts[0])
            held[window] = False
            for k in np.flatnonzero(scores >= SCORE):
                yield int(row[first + half]), int(index.item_of[block * index.block + k]), float(scores[k])


def leaks(texts: pa.Array, index: ItemIndex) -> dict[tuple[int, int], tuple[float, float, float]]:
    """Best score, question share and answer share of each item found in each text."""
    found = words_of(texts, between=PUNCTUATION)
    best: dict[tuple[int, int], float] = {}
    for row, item, score in retrieve(found, index):
        best[row, item] = max(score, best.get((row, item), 0.0))
    out = {}
    for (row, item), score in best.items():
        text = found.hash[slice(*np.searchsorted(found.row, [row, row + 1]))]
        shares = held_share(index.question[item], text), held_share(index.answer[item], text)
        if min(shares) >= OVERLAP:
            out[row, item] = (score, *shares)
    return out


def stored_index(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``part``: the parts of the index, kept in the shared folder."""
    items = cut(item_words(benchmark, id_col, text_col).withColumn("row", F.monotonically_increasing_id()))
    pieces, words = items.agg(F.coalesce(F.sum("pieces"), F.lit(0)), F.sum(F.size("words"))).first()
    holders = items.select(F.explode("held").alias("word")).groupBy("word").agg(F.count("*").alias("holders"))
    known = items.select("row", F.explode(F.array_distinct("held")).alias("word")).join(holders, "word")
    known = known.groupBy("row").agg(F.collect_list(F.struct("word", "holders")).alias("known"))
    weighted = items.join(known, "row").select("row", "item_id", "question", "pieces", "words", F.col("known.word").alias("known"), F.col("known.holders").alias("holders"))

    def build(table: pa.Table) -> pa.Table:
        return pa.table({"part": pa.array([pickle.dumps(build_index(table.to_pylist(), pieces, words / pieces))], pa.binary())})

    # By the benchmark's size alone, however Spark has dealt its rows.
    parts = -(-pieces // PIECES) or 1
    return cut(weighted.groupBy(F.pmod(F.xxhash64("row"), F.lit(parts)).alias("number")).applyInArrow(build, "part binary"))


def search(docs: DataFrame, index: Broadcast, id_col: str, text_col: str) -> DataFrame:
    """The items of one part of the index that occur in ``docs``."""

    def found_in(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in chunks(batch):
            found = leaks(part.column("text"), index.value)
            if found:
                rows = pa.array([row for row, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(rows), pa.array([index.value.ids[item] for _, item in found], pa.int64()),
                     *(pa.array([values[k] for values in found.values()]) for k in range(3))],
                    [id_col, "item_id", "score", "question_share", "answer_share"])

    return map_arrow(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), found_in, found_schema(id_col))


def found_schema(id_col: str) -> str:
    return f"`{id_col}` long, item_id long, score double, question_share double, answer_share double"


def search_parts(docs: DataFrame, parts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The items of all parts that occur in ``docs``. With several parts, each search is finished and
    stored before the next part is sent out."""
    spark = docs.sparkSession
    several, out = parts.count() > 1, spark.createDataFrame([], found_schema(id_col))
    for (part,) in parts.toLocalIterator():
        index = spark.sparkContext.broadcast(pickle.loads(part))
        found = search(docs, index, id_col, text_col)
        if not several:
            return found
        out = out.union(cut(found))
        index.unpersist()
    return out


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and test item found in it: ``id, item_id, score, question_share, answer_share``.

    Null and empty texts hold no item; items without words are found nowhere. Rows that repeat a
    document, or items that repeat a text, are each reported. Other columns of ``docs`` are ignored.
    """
    return search_parts(docs, stored_index(benchmark), id_col, text_col)


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` (all columns) whose ``text`` holds no test item."""
    parts = stored_index(benchmark)
    several = parts.count() > 1

    def clean(index: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in chunks(batch):
                    kept = np.ones(part.num_rows, dtype=bool)
                    kept[[row for row, _ in leaks(part.column("text"), index.value)]] = False
                    yield part.filter(pa.array(kept))

        return keep

    for (part,) in parts.toLocalIterator():
        docs = docs.mapInArrow(clean(docs.sparkSession.sparkContext.broadcast(pickle.loads(part))), docs.schema)
        docs = cut(docs) if several else docs
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ``benchmark`` item that occurs in ``documents``, with the document that holds it."""
    return contaminated(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
