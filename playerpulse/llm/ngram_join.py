"""Similarity join of documents on their sets of word n-grams, by prefix trees.

Two documents link when the Jaccard similarity of their n-gram sets reaches a threshold. The join
finds every link:

1. Documents with equal sets collapse into one vertex.
2. Under one global order of n-grams, common ones last, two linked sets share an n-gram among their
   first few. Vertices that share such a *lead* n-gram often enough to link at all form candidate
   families; most documents share too few and drop out here. An n-gram that turns out to lead many vertices moves
   back in the order first, so that unrelated documents do not meet in ever larger families as a corpus grows.
3. Each family's ordered sets go into a prefix tree. Every set descends the tree, adds up its
   overlap once per shared path, and leaves a subtree when the words left cannot reach the threshold.

Families larger than a block are split by set size and joined block against block, as far as sets of these
sizes can link at all, so no task holds an unbounded group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playerpulse.llm.shared import connected_components, map_arrow
from playerpulse.llm.words import Words, chunks, ngrams, words_of
from playerpulse.session import broadcast_if_small, cut

#: The global order knows the frequency of this many common n-grams and words; the lists go to every task.
COMMON_NGRAMS, COMMON_WORDS = 1 << 20, 1 << 18
#: Up to so many vertices under one lead n-gram are compared pair by pair before the tree join.
PAIRED = 32
#: How often n-grams that lead more vertices than that move back in the global order.
REORDERED = 2
#: Vertices of one family in one block, and n-grams of all their sets; two blocks meet in one task.
BLOCK, BLOCK_NGRAMS = 2048, 1 << 21
#: Bytes of text in which repeated n-grams are counted together; with less, fewer common ones are noticed.
COUNTED_BYTES = 4_000_000
#: Slots of the bitmap that tells a scan which documents belong to a family: 4 MB.
SLOTS = 1 << 25


def all_ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and first word of every n-gram. A text with fewer than ``n`` words has one n-gram, its whole
    sequence; a text without words has none."""
    whole = np.flatnonzero(words.row[: max(0, len(words.row) - n + 1)] == words.row[n - 1 :])
    row, gram = ngrams(words, n)
    for k in range(1, n):
        short = np.flatnonzero(words.per_row() == k)
        if len(short):
            some_row, some = ngrams(words, k)
            keep = np.isin(some_row, short)
            row, gram = np.concatenate([row, some_row[keep]]), np.concatenate([gram, some[keep] + np.uint64(k)])
            whole = np.concatenate([whole, np.searchsorted(words.row, some_row[keep])])
    return row, gram, whole


def distinct_ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and first word of every distinct n-gram, by row, then hash."""
    row, gram, word = all_ngrams(words, n)
    order = np.lexsort((gram, row))
    row, gram = row[order], gram[order]
    first = np.ones(len(row), dtype=bool)
    first[1:] = (row[1:] != row[:-1]) | (gram[1:] != gram[:-1])
    return row[first], gram[first].view(np.int64), word[order][first]


def ngram_sets(batch: pa.RecordBatch, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct n-gram of the texts in ``batch``, by row, then hash."""
    return distinct_ngrams(words_of(batch.column("text")), n)[:2]


def levels_of(known: np.ndarray, level: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The level of each wanted hash; 0 for those that are not known."""
    if not len(known):
        return np.zeros(len(wanted), dtype=np.int64)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return np.where(known[at] == wanted, level[at], 0)


@dataclass
class Frequencies:
    """The most frequent n-grams and words of a corpus in ascending order of their hashes, with the level of their
    frequency, a logarithm in whole numbers; ``total`` is the level of all words together."""

    gram: np.ndarray
    gram_level: np.ndarray
    word: np.ndarray
    word_level: np.ndarray
    total: int

    def weights(self, words: Words, n: int, gram: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The level of each n-gram: as counted, or at least as its words let expect. ``first`` is its first word."""
        share = np.append(levels_of(self.word, self.word_level, words.hash.view(np.int64)) - self.total, np.zeros(n, dtype=np.int64))
        row = np.append(words.row, np.full(n, -1))
        expected = np.full(len(gram), self.total)
        for k in range(n):
            expected += np.where(row[first + k] == row[first], share[first + k], 0)
        return np.maximum(expected, levels_of(self.gram, self.gram_level, gram))

    def raised(self, gram: np.ndarray, level: np.ndarray) -> Frequencies:
        """These frequencies with further n-grams. No n-gram falls to a lower level."""
        gram, level = np.concatenate([self.gram, gram]), np.concatenate([self.gram_level, level])
        order = np.lexsort((-level, gram))
        known, first = np.unique(gram[order], return_index=True)
        return replace(self, gram=known, gram_level=level[order][first])


def common_ngrams(docs: DataFrame, n: int) -> Frequencies:
    """The most frequent n-grams and words of the corpus, from what repeats within the partitions. They steer
    the order only: links do not depend on them."""

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {size: (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for size in (1, n)}
        for batch in batches:
            for part in chunks(batch, most=COUNTED_BYTES):
                words = words_of(part.column("text"))
                for size, seen in ((1, words.hash.view(np.int64)), (n, distinct_ngrams(words, n)[1])):
                    new, times = np.unique(seen, return_counts=True)
                    known, count = found[size]
                    both, back = np.unique(np.concatenate([known, new[times > 1]]), return_inverse=True)
                    found[size] = both, np.bincount(back, np.concatenate([count, times[times > 1]]), len(both)).astype(np.int64)
        for size, (known, count) in found.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(known), size)), pa.array(known), pa.array(count)], ["size", "gram", "n"])

    counts = cut(docs.select("text").mapInArrow(repeated, "size long, gram long, n long").groupBy("size", "gram").agg(F.sum("n").alias("n")))
    level = F.ceil(F.log2("n") * 8)
    levels = counts.groupBy("size", level.alias("level")).agg(F.count("*").alias("rows"), F.sum("n").alias("n")).orderBy(F.desc("level")).collect()

    def top(size: int, room: int) -> tuple[np.ndarray, np.ndarray]:
        lowest = None
        for found in levels:
            if found["size"] == size:
                room -= found["rows"]
                if room < 0:
                    break
                lowest = found["level"]
        if lowest is None:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        found = counts.where((F.col("size") == size) & (level >= lowest)).select("gram", level.alias("level")).toArrow().sort_by("gram")
        return found.column("gram").to_numpy(), found.column("level").to_numpy()

    total = sum(found["n"] for found in levels if found["size"] == 1)
    return Frequencies(*top(n, COMMON_NGRAMS), *top(1, COMMON_WORDS), math.ceil(8 * math.log2(max(1, total))))


def ordered_ngrams(batch: pa.RecordBatch, n: int, common: Frequencies) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and hash of every distinct n-gram, by row, then hash, and the positions that put each row's n-grams into the
    global order: rare before common, then by hash."""
    words = words_of(batch.column("text"))
    row, gram, first = distinct_ngrams(words, n)
    return row, gram, np.lexsort((gram, common.weights(words, n, gram, first), row))


def lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values, pa.int64()))


class PrefixTree:
    """Ordered n-gram sets with shared beginnings stored once. A node holds a run of n-grams, the
    smallest set size below it and the longest rest of a set below it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">i8").tobytes())
        self.nodes: list[tuple] = []
        self.roots = self._grow(order, 0)

    def _grow(self, members: list[int], depth: int) -> list[int]:
        """Nodes for ``members``, which agree on their first ``depth`` n-grams."""
        made, stack = [], [(members, depth, None)]
        while stack:
            members, depth, parent = stack.pop()
            begin = 0
            while begin < len(members):
                first = self.sets[members[begin]]
                if len(first) == depth:
                    self.nodes[parent][4].append(members[begin])
                    begin += 1
                    continue
                end = begin + 1
                while end < len(members) and self.sets[members[end]][depth] == first[depth]:
                    end += 1
                last = self.sets[members[end - 1]]
                size = min(len(first), len(last))
                differ = np.flatnonzero(first[depth:size] != last[depth:size])
                to = depth + int(differ[0]) if len(differ) else size
                lengths = [len(self.sets[m]) for m in members[begin:end]]
                node = len(self.nodes)
                self.nodes.append((first[depth:to], min(lengths), max(lengths) - to, [], []))
                (made if parent is None else self.nodes[parent][3]).append(node)
                stack.append((members[begin:end], to, node))
                begin = end
        return made

    def matches(self, size: int, place: np.ndarray, top: int, bottom: int) -> list[int]:
        """Members whose similarity with a set of ``size`` n-grams is at least ``top / bottom``;
        ``place`` gives the rank in that set of every n-gram, from 1, and 0 for the others."""
        found = []
        stack = [(node, 0, 0) for node in self.roots]
        while stack:
            node, overlap, used = stack.pop()
            run, smallest, rest, below, members = self.nodes[node]
            ranks = place[run]
            hits = np.count_nonzero(ranks)
            if hits:
                overlap += hits
                used = int(ranks.max())
            if (overlap + min(size - used, rest)) * (top + bottom) < top * (size + smallest):
                continue
            found += [m for m in members if overlap * (top + bottom) >= top * (size + len(self.sets[m]))]
            stack += [(child, overlap, used) for child in below]
        return found


def join_block(table: pa.Table, top: int, bottom: int) -> pa.Table:
    """All links within one block, or between two: each vertex with a vertex of its component here
    and the number of documents it links with."""
    vertex, copies = table.column("vertex").to_pylist(), table.column("copies").to_pylist()
    left = np.array(table.column("block").to_pylist()) == table.column("one")[0].as_py()
    same = table.column("one")[0].as_py() == table.column("other")[0].as_py()
    grams = table.column("grams").combine_chunks()
    flat = grams.flatten().to_numpy()
    ends = np.concatenate([[0], np.cumsum(np.diff(grams.offsets.to_numpy()))])
    codes = np.unique(flat, return_inverse=True)[1]
    sets = [codes[a:b] for a, b in zip(ends[:-1], ends[1:])]
    stored = np.flatnonzero(left)
    tree = PrefixTree([sets[i] for i in stored])
    place = np.zeros(codes.max(initial=0) + 1, dtype=np.int64)
    parent, links = list(range(len(sets))), [0] * len(sets)

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for x in range(len(sets)) if same else np.flatnonzero(~left).tolist():
        place[sets[x]] = np.arange(1, len(sets[x]) + 1)
        for m in tree.matches(len(sets[x]), place, top, bottom):
            y = int(stored[m])
            if x != y:
                links[x] += copies[y]
                links[y] += 0 if same else copies[x]
                parent[root(x)] = root(y)
        place[sets[x]] = 0
    kept = [i for i in range(len(sets)) if links[i]]
    return pa.table({"a": pa.array([vertex[i] for i in kept], pa.int64()), "b": pa.array([vertex[root(i)] for i in kept], pa.int64()),
                     "links": pa.array([links[i] for i in kept], pa.int64())})


def shared_leads(leads: DataFrame) -> DataFrame:
    """The rows of ``leads (vertex, n, gram)`` whose n-gram leads several vertices, with the smallest of these as ``hub``
    and their number as ``members``. Most n-grams lead one vertex only, so the leads are shuffled this one time."""
    alike = Window.partitionBy("gram")
    return leads.select("*", F.min("vertex").over(alike).alias("hub"), F.max("vertex").over(alike).alias("last"),
                        F.count("*").over(alike).alias("members")).where("hub <> last").drop("last")


def candidate_edges(leads: DataFrame, top: int, bottom: int) -> DataFrame:
    """Edges that connect every two vertices that can link, from ``leads (vertex, n, gram)``.

    Few vertices under one n-gram are paired and kept if they share as many lead n-grams as the
    threshold demands. Many hang on the smallest one, so a group adds edges in proportion to its size.
    """
    shared = cut(shared_leads(leads))
    stars = shared.where(f"members > {PAIRED} and vertex <> hub").select(F.col("vertex").alias("a"), F.col("hub").alias("b"))
    pairs = shared.where(f"members <= {PAIRED}").groupBy("gram").agg(F.array_sort(F.collect_set(F.struct("vertex", "n"))).alias("v"))
    pairs = pairs.selectExpr(f"""inline(flatten(transform(v, (x, i) -> transform(
        filter(slice(v, i + 2, size(v)), y -> least(x.n, y.n) * {bottom} >= greatest(x.n, y.n) * {top}),
        y -> struct(x.vertex AS a, y.vertex AS b, x.n AS m, y.n AS n)))))""")
    overlap = f"({top} * (m + n) + {top + bottom - 1}) div {top + bottom}"
    enough = f"{overlap} + 1 - ({top} * greatest(m, n) + {bottom - 1}) div {bottom}"
    return pairs.groupBy("a", "b", "m", "n").count().where(f"count >= {enough}").select("a", "b").union(stars.distinct())


def meetings(families: DataFrame, top: int, bottom: int) -> DataFrame:
    """Where the vertices of ``families (node, component, copies, n)`` meet: ``vertex, copies, component, block, one, other``,
    a row for each pair of blocks that a vertex takes part in.

    A family that fits one block stays whole. A larger one falls into levels of set size, so wide that sets that can
    link are on the same level or on neighbouring ones, and each level into blocks.
    """
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n") / BLOCK_NGRAMS))
    width = 1.001 * math.log(bottom / top) if top < bottom else 1.0
    whole = families.groupBy("component").agg((blocks == 1).alias("whole"))
    levelled = families.join(whole, "component").withColumn("level", F.when(F.col("whole"), 0).otherwise(F.floor(F.log("n") / width)))
    levels = levelled.groupBy("component", "level").agg(blocks.alias("blocks")).groupBy("component").agg(
        F.map_from_entries(F.collect_list(F.struct("level", "blocks"))).alias("blocks"))
    # A block's number holds its level in the upper half.
    placed = levelled.join(levels, "component").withColumn(
        "block", F.expr("shiftleft(level, 32) + pmod(xxhash64(node), blocks[level])"))
    partners = F.expr("""flatten(transform(filter(array(level - 1, level, level + 1), x -> map_contains_key(blocks, x)),
        x -> transform(sequence(0L, blocks[x] - 1), k -> shiftleft(x, 32) + k)))""")
    return placed.select(F.col("node").alias("vertex"), "copies", "component", "block", F.explode(partners).alias("k")).select(
        "vertex", "copies", "component", "block", F.least("block", "k").alias("one"), F.greatest("block", "k").alias("other"))


def map_chosen(docs: DataFrame, ids: DataFrame, work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``work`` applied to the rows of ``docs`` whose id is among ``ids``, and to a few others. Texts are not shuffled."""

    def slot(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(SLOTS)).cast("int")

    filled = ids.select(slot("id").alias("slot")).groupBy(F.expr("slot div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, slot % 64)")).alias("bits")).toArrow()
    members = np.zeros(SLOTS // 64, dtype=np.int64)
    members[filled["word"].to_numpy()] = filled["bits"].to_numpy()
    members = docs.sparkSession.sparkContext.broadcast(members)

    def chosen(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        at = batch.column("slot").to_numpy()
        return work(batch.filter(pa.array(members.value[at // 64] >> at % 64 & 1 == 1)))

    return map_arrow(docs.where("id is not null").withColumn("slot", slot("id")), chosen, schema)


def family_links(docs: DataFrame, families: DataFrame, n: int, common, top: int, bottom: int) -> DataFrame:
    """``(a, b, links)`` from the tree join of every family ``(node, component, copies, n)``."""

    def ordered_sets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in chunks(batch):
            row, gram, order = ordered_ngrams(part, n, common.value)
            grams = lists(gram[order], np.cumsum(np.bincount(row, minlength=part.num_rows)))
            yield pa.RecordBatch.from_arrays([part.column("id"), grams], ["vertex", "grams"])

    sets = map_chosen(docs, families.select(F.col("node").alias("id")), ordered_sets, "vertex long, grams array<long>")
    met = sets.join(broadcast_if_small(cut(meetings(families, top, bottom))), "vertex")
    return met.groupBy("component", "one", "other").applyInArrow(
        lambda table: join_block(table, top, bottom), "a long, b long, links long")


def other_copies(sets: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(id, mark1)`` of the documents that a vertex of another id stands for."""
    mark = ["n", "mark1", "mark2"]
    others = sets.where("id is not null and n > 0").select("id", *mark).join(vertices.where("copies > 1"), mark).where("id <> vertex")
    return broadcast_if_small(cut(others.select("id", "mark1").distinct()))


def vertex_leads(sets: DataFrame, others: DataFrame) -> DataFrame:
    """``(vertex, n, gram)`` for the lead n-grams of one document of every vertex. Only the ``others`` are looked up, so the
    leads stay where they are."""
    return sets.where("id is not null and n > 0").join(others, ["id", "mark1"], "left_anti").select(
        F.col("id").alias("vertex"), "n", F.explode("lead").alias("gram"))


def crowded_ngrams(leads: DataFrame) -> DataFrame:
    """``(gram, level)`` of the n-grams that lead more vertices than are compared pair by pair, the most frequent ones if there
    are very many."""
    counts = leads.groupBy("gram").count().where(f"count > {PAIRED}")
    return cut(counts.orderBy(F.desc("count")).limit(COMMON_NGRAMS).select("gram", F.ceil(F.log2("count") * 8).alias("level")))


def similar_documents(docs: DataFrame, n: int = 5, similarity: str = "0.8", id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id, n_shingles, component_id, n_links``.

    ``n_shingles`` is the size of the document's set of ``n``-word sequences, ``component_id`` the
    smallest id reachable by links of at least ``similarity`` (a decimal, compared exactly), and
    ``n_links`` the number of other documents linked with it directly.

    Null and empty texts have no n-grams and link with nothing. Equal texts always link. Rows that
    repeat an id count as one document. A row without an id is returned with a null component and
    takes part in no link. Only the two named columns are read, whatever else ``docs`` holds.
    """
    share = Fraction(similarity)
    top, bottom = share.numerator, share.denominator
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(common_ngrams(docs, n))
    # Two different sets can only link if their union has at least this many n-grams.
    least = -(-bottom // (bottom - top)) - 1 if top < bottom else 1 << 62

    def leads_by(common) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
        def leads(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for part in chunks(batch):
                row, gram, order = ordered_ngrams(part, n, common.value)
                size = np.bincount(row, minlength=part.num_rows)
                begin = np.concatenate([[0], np.cumsum(size)[:-1]])
                filled = np.flatnonzero(size)
                mark = []
                for odd in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
                    total = np.zeros(part.num_rows, dtype=np.uint64)
                    mixed = gram.view(np.uint64) ^ np.uint64(odd)
                    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(odd)
                    total[filled] = np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), begin[filled]) if len(filled) else 0
                    mark.append(pa.array(total.view(np.int64)))
                ordered = gram[order]
                lead = np.where(size >= least, size - -(-top * size // bottom) + 1, 0)
                taken = np.arange(len(gram)) - begin[row] < lead[row]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(size), *mark, lists(ordered[taken], np.cumsum(lead))],
                    ["id", "n", "mark1", "mark2", "lead"])

        return leads

    schema = "id long, n long, mark1 long, mark2 long, lead array<long>"
    sets = cut(map_arrow(docs, leads_by(common), schema))
    vertices = cut(sets.where("id is not null and n > 0").groupBy("n", "mark1", "mark2").agg(
        F.min("id").alias("vertex"), F.count("*").alias("copies")))
    others = other_copies(sets, vertices)
    led = sets
    for _ in range(REORDERED):
        crowded = crowded_ngrams(vertex_leads(led, others))
        found = crowded.toArrow()
        if not found.num_rows:
            break
        # Only sets led by a crowded n-gram get other leads when it moves back.
        common = docs.sparkSession.sparkContext.broadcast(common.value.raised(found["gram"].to_numpy(), found["level"].to_numpy()))
        moved = cut(vertex_leads(led, others).join(F.broadcast(crowded), "gram", "left_semi").select(F.col("vertex").alias("id")).distinct())
        again = map_chosen(docs, moved, leads_by(common), schema)
        moved = broadcast_if_small(moved)
        led = cut(led.join(moved, "id", "left_anti").unionByName(again.join(moved, "id", "left_semi")))
    edges = candidate_edges(vertex_leads(led, others), top, bottom)
    families = cut(connected_components(edges))
    families = families.join(vertices.select(F.col("vertex").alias("node"), "copies", "n"), "node")
    links = cut(family_links(docs, families, n, common, top, bottom))
    joined = connected_components(links.select("a", "b"))
    linked = links.groupBy(F.col("a").alias("vertex")).agg(F.sum("links").alias("others"))
    placed = vertices.join(joined, vertices["vertex"] == joined["node"], "left").join(linked, "vertex", "left").select(
        "n", "mark1", "mark2", F.coalesce("component", "vertex").alias("component_id"),
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sets.join(placed, ["n", "mark1", "mark2"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        F.when(F.col("id").isNotNull(), F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"))


def without_near_duplicates(docs: DataFrame, n: int = 5, similarity: str = "0.8") -> DataFrame:
    """One row of ``docs`` (all columns) for each class of near duplicates.

    Rows are told apart by their id and text together, so different texts under one id, or without an id, are each
    judged by themselves. Of rows that repeat both, one stays. Texts without words link with nothing."""
    key = F.xxhash64(docs["doc_id"], docs["text"])
    classes = similar_documents(docs.select(key.alias("doc_id"), "text"), n, similarity)
    marked = cut(classes.groupBy(F.col("doc_id").alias("marked_key")).agg(
        F.bool_or(F.col("doc_id") != F.col("component_id")).alias("dropped"), F.count("*").alias("copies")).where("dropped or copies > 1"))
    repeated = cut(marked.where("not dropped").select("marked_key"))
    single = docs.join(broadcast_if_small(marked.select("marked_key")), key == F.col("marked_key"), "left_anti")
    return single.unionByName(docs.join(broadcast_if_small(repeated), key == F.col("marked_key"), "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of ``documents``: links join texts that share nine tenths of their
    three-word sequences."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), n=3, similarity="0.9")
