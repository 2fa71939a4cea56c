"""Shared beginnings of conversations, found with adaptive radix trees.

Every turn gets an id of fixed width, so a conversation is a string of bytes. Each task puts its conversations
into a radix tree whose nodes grow with their number of children and hold unbranched stretches as one
run of bytes; only depths that fall between two turns are nodes of the result. Tasks hand on
one row per node, and rows of the same node are added up, so a beginning that very many conversations share
costs each task a single row.

Figures of whole subtrees come from sums over conversations, not from walking the tree level by level. Each node
belongs to its smallest conversation, and what a conversation shares with smaller ones is always its beginning. So a
node's subtree repeats, for every other member, the words from that node to the end of this beginning.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.session import cut

#: Bytes of a turn id: the turn's number of words, then a digest of its role and text.
WIDTH, WORD_BYTES = 16, 4
#: Turns of a conversation that one row holds; a longer one continues in further rows.
SEGMENT = 4096
#: Tree nodes that a task holds before it hands on what it has.
NODES = 200_000
#: Parts that a node's children are dealt to when they look up their parent.
PARTS = 16
#: Characters of joined ids that travel in one row.
TEXT = 1 << 16
PATHS = "conv_id long, start binary, depth long, before long, path binary, `end` binary, total long"
PARTIAL = "node binary, parent binary, depth long, before long, n_convs long, first struct<conv_id:long,shared:long,top:long,above:long>, shared long, leaves long"


class Node:
    """A radix tree node: the run of bytes that leads to it, its children, and the sums over all keys through it.

    Up to 16 children are found by a search among their first bytes, up to 48 through an index of 256
    places, more in a table with a place for every byte."""

    __slots__ = ("run", "keys", "children", "sums")

    def __init__(self, run: bytes, sums: tuple):
        self.run, self.sums, self.keys, self.children = run, sums, b"", []

    def find(self, byte: int) -> Node | None:
        if self.keys is None:
            return self.children[byte]
        if len(self.children) > 16:
            at = self.keys[byte] - 1
        else:
            at = self.keys.find(byte)
        return self.children[at] if at >= 0 else None

    def put(self, child: Node) -> None:
        """Add ``child``, or put it in the place of the child with the same first byte."""
        byte, size = child.run[0], len(self.children)
        if self.keys is None:
            self.children[byte] = child
        elif self.find(byte) is not None:
            self.children[self.keys[byte] - 1 if size > 16 else self.keys.find(byte)] = child
        elif size < 16:
            self.keys += child.run[:1]
            self.children.append(child)
        elif size < 48:
            if size == 16:
                index = bytearray(256)
                for place, key in enumerate(self.keys):
                    index[key] = place + 1
                self.keys = index
            self.children.append(child)
            self.keys[byte] = size + 1
        else:
            self.children = [self.children[place - 1] if place else None for place in self.keys]
            self.keys = None
            self.children[byte] = child


def added(one: tuple, other: tuple) -> tuple:
    """Sums of two groups of conversations: their number, the smallest with its own figures, and two totals."""
    return one[0] + other[0], min(one[1], other[1]), one[2] + other[2], one[3] + other[3]


def insert(root: Node, key: bytes, sums: tuple) -> int:
    """Put ``key`` into the tree; gives the number of new nodes."""
    parent, node, at = None, root, 0
    while True:
        run = node.run
        if not key.startswith(run, at):
            same = 0
            while at + same < len(key) and key[at + same] == run[same]:
                same += 1
            upper = Node(run[:same], node.sums)
            node.run = run[same:]
            upper.put(node)
            parent.put(upper)
            node = upper
        node.sums = added(node.sums, sums)
        at += len(node.run)
        if at == len(key):
            return 1
        child = node.find(key[at])
        if child is None:
            node.put(Node(key[at:], sums))
            return 2
        parent, node = node, child


def turn_nodes(root: Node, start: bytes, depth: int, before: int) -> Iterator[tuple]:
    """Every node between two turns: its name and that of its parent, depth, words before its last turn, sums."""
    if not start:
        yield start, None, 0, 0, root.sums
    stack = [(root, b"", start, None, depth, before)]
    while stack:
        node, data, name, parent, depth, before = stack.pop()
        data += node.run
        while len(data) >= WIDTH:
            turn, data = data[:WIDTH], data[WIDTH:]
            name, parent, depth = md5(name + turn).digest(), name, depth + 1
            yield name, parent, depth, before, node.sums
            before += int.from_bytes(turn[:WORD_BYTES], "big")
        stack += [(child, data, name, parent, depth, before) for child in node.children if child is not None]


def table_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def conversation_paths(turns: DataFrame) -> DataFrame:
    """The turn ids of every conversation end to end, from ``turns (conv_id, turn, id)``.

    Rows without an id only say that the conversation exists. ``start``, ``depth`` and ``before`` tell where in
    a long conversation a row begins; its last row has the node where it ends and its words in total."""
    schema = pa.schema([("conv_id", pa.int64()), ("start", pa.binary()), ("depth", pa.int64()), ("before", pa.int64()),
                        ("path", pa.binary()), ("end", pa.binary()), ("total", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, start, depth, before, path, out = None, b"", 0, 0, [], []

        def step() -> tuple[bytes, int]:
            name, words = start, before
            for turn in path:
                name, words = md5(name + turn).digest(), words + int.from_bytes(turn[:WORD_BYTES], "big")
            return name, words

        for batch in batches:
            for conversation, turn in zip(batch.column("conv_id").to_pylist(), batch.column("id").to_pylist()):
                if conversation != now:
                    if now is not None:
                        out.append((now, start, depth, before, b"".join(path), *step()))
                    now, start, depth, before, path = conversation, b"", 0, 0, []
                if turn is None:
                    continue
                if len(path) == SEGMENT:
                    name, words = step()
                    out.append((now, start, depth, before, b"".join(path), None, None))
                    start, depth, before, path = name, depth + SEGMENT, words, []
                path.append(turn)
            if out:
                yield table_of(out, schema)
                out = []
        if now is not None:
            yield table_of([(now, start, depth, before, b"".join(path), *step())], schema)

    # By a hash of the id: Spark leaves out a repartition by a column that the input is dealt by already, and may then
    # deal the input otherwise while it runs.
    dealt = turns.where("conv_id is not null").repartition(F.xxhash64("conv_id")).sortWithinPartitions("conv_id", "turn", "id")
    return dealt.select("conv_id", "id").mapInArrow(read, PATHS)


def node_sums(paths: DataFrame) -> DataFrame:
    """One row per trie node, summed over the conversations through it. ``paths`` also has each conversation's own
    ``shared``, ``top``, ``above`` and ``leaf``."""
    figures = pa.struct([("conv_id", pa.int64()), ("shared", pa.int64()), ("top", pa.int64()), ("above", pa.int64())])
    schema = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("before", pa.int64()),
                        ("n_convs", pa.int64()), ("first", figures), ("shared", pa.int64()), ("leaves", pa.int64())])

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, size = {}, 0

        def emit() -> Iterator[pa.RecordBatch]:
            rows = []
            for (start, depth, before), root in trees.items():
                for node, parent, level, words, (n, first, shared, leaves) in turn_nodes(root, start, depth, before):
                    rows.append((node, parent, level, words, n, dict(zip(("conv_id", "shared", "top", "above"), first)), shared, leaves))
                    if len(rows) == 10_000:
                        yield table_of(rows, schema)
                        rows = []
            if rows:
                yield table_of(rows, schema)

        for batch in batches:
            for row in batch.to_pylist():
                own = (row["conv_id"], row["shared"], row["top"], row["above"])
                sums = (1, own, row["shared"], row["leaf"])
                place = (row["start"], row["depth"], row["before"])
                if place not in trees:
                    trees[place] = Node(b"", (0, own, 0, 0))
                size += insert(trees[place], row["path"], sums)
                if size > NODES:
                    yield from emit()
                    trees, size = {}, 0
        yield from emit()

    partial = paths.select("conv_id", "start", "depth", "before", "path", "shared", "top", "above", "leaf").mapInArrow(grow, PARTIAL)
    same = (F.any_value(c).alias(c) for c in ("parent", "depth", "before"))
    return partial.groupBy("node").agg(*same, F.sum("n_convs").alias("n_convs"), F.min("first").alias("first"),
                                       F.sum("shared").alias("shared"), F.sum("leaves").alias("leaves"))


def joined_ids(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: SHA-256 of the ids of the conversations that end at each node, ascending, with commas.

    The ids are sorted and joined piece by piece in many tasks; only a node's pieces then pass one task in order."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, first, held, size = None, None, [], 0
        for batch in batches:
            out = []
            for name, conversation in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if name != node or size > TEXT:
                    if held:
                        out.append((node, first, ",".join(held)))
                    node, first, held, size = name, conversation, [], 0
                held.append(str(conversation))
                size += len(held[-1]) + 1
            if out:
                yield table_of(out, pieces)
        if held:
            yield table_of([(node, first, ",".join(held))], pieces)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            out = []
            for name, text in zip(batch.column("node").to_pylist(), batch.column("text").to_pylist()):
                if name == node:
                    digest.update(b"," + text.encode())
                    continue
                if digest:
                    out.append((node, digest.hexdigest()))
                node, digest = name, sha256(text.encode())
            if out:
                yield table_of(out, result)
        if digest:
            yield table_of([(node, digest.hexdigest())], result)

    pieces = pa.schema([("node", pa.binary()), ("first", pa.int64()), ("text", pa.string())])
    result = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    sorted_ends = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    joined = sorted_ends.mapInArrow(texts, "node binary, first long, text string")
    return joined.repartition("node").sortWithinPartitions("node", "first").select("node", "text").mapInArrow(digests, "node binary, ends_sha256 string")


def owners(nodes: DataFrame) -> DataFrame:
    """Per conversation that is the smallest of some node: the words before its first such node, that node's depth and
    parent's conversation, and whether its last one has no children."""
    top = nodes.groupBy(F.col("first.conv_id").alias("conv_id")).agg(
        F.min(F.struct("depth", "before", "parent")).alias("top"), F.max((F.col("n_children") == 0).cast("int")).alias("leaf"))
    top = top.select("conv_id", "leaf", F.col("top.before").alias("shared"), F.col("top.depth").alias("top"), "top.parent")
    # A parent with very many children is looked up in several places.
    parents = nodes.where("n_convs > 1 and n_children > 0").select(
        F.col("node").alias("parent"), F.col("first.conv_id").alias("above"), F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    return top.withColumn("part", F.pmod(F.xxhash64("conv_id"), F.lit(PARTS)).cast("int")).join(parents, ["parent", "part"], "left").drop("parent", "part")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns (conv_id, turn, role, text)``, the empty one included.

    ``conv_id`` is the smallest conversation with this beginning, ``parent_conv_id`` that of the beginning one turn
    shorter (null for the empty one), ``depth`` its turns and ``n_convs`` the conversations that have it. ``n_children``
    counts the beginnings one turn longer, ``n_leaves`` those in the subtree that nothing continues. ``saved_tokens`` are the words that
    need no second pass when shared turns of the subtree are processed once. ``ends_sha256`` is the digest of the ids, joined by
    commas, of the conversations that end here.

    Turns are taken in the order of ``turn``, null first; equal ones in a fixed order of their contents. Null roles and
    texts count as empty, and repeated rows as turns. Rows without a ``conv_id`` are ignored. ``conversations
    (conv_id)`` may name conversations that have no turns. Without any conversation there are no rows."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))), 2 * WORD_BYTES, "0")
    name = F.substring(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)), 1, 2 * (WIDTH - WORD_BYTES))
    ids = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.unhex(F.concat(words, name)).alias("id"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    paths = cut(conversation_paths(ids))
    unknown = {"shared": F.lit(0), "top": F.lit(0), "above": F.lit(None).cast("long"), "leaf": F.lit(0)}
    nodes = node_sums(paths.withColumns(unknown)).select("node", "parent", "depth", "before", "n_convs", "first")
    nodes = cut(nodes)
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    counted = cut(nodes.join(children, "node", "left").fillna(0, ["n_children"]))
    ends = paths.where("`end` is not null").select("conv_id", F.col("end").alias("node"), "total")
    own = ends.select("conv_id", "total").join(owners(counted), "conv_id", "left").select(
        "conv_id", F.coalesce("shared", "total").alias("shared"), F.coalesce("top", F.lit(-1)).alias("top"), "above", F.coalesce("leaf", F.lit(0)).alias("leaf"))
    summed = node_sums(paths.join(own, "conv_id"))
    saved = F.col("shared") - F.col("first.shared") - (F.col("n_convs") - 1) * F.col("before")
    return summed.join(counted.select("node", "n_children"), "node").join(joined_ids(ends.select("node", "conv_id")), "node", "left").select(
        "first.conv_id", "depth",
        F.when(F.col("depth") > F.col("first.top"), F.col("first.conv_id")).otherwise(F.col("first.above")).alias("parent_conv_id"),
        "n_convs", "n_children", F.col("leaves").alias("n_leaves"), saved.alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"))
