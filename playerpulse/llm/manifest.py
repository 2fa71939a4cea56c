"""A dataset manifest as a persistent Merkle tree: which rows changed since the tree was built, and proof for each.

Every source has a tree of SHA-256 digests over its rows, sixteen nodes under each parent; the trees' roots
are the leaves of one more tree, whose root stands for the whole dataset. The tree is never rebuilt for a
changed row. Each one makes a version of its own, which copies only the nodes on the path from the row to
the root and shares all others with the first version.

A task works on an aligned block of 4,096 nodes. The tops of the blocks are the nodes of the next tier, which is
dealt to tasks in the same way, so a source of any size is spread out. On the way back, each block gets
the digests beside the path from its top to the root, and its versions go on along that path.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.operators.ranking import global_row_number
from playerpulse.session import cut

#: Nodes under one parent.
FAN = 16
#: Levels of a block, which has FAN ** LEVELS nodes at its lowest level.
LEVELS = 3
BLOCK = FAN**LEVELS
PATH = "path array<struct<before:string,after:string>>"


@dataclass
class Manifest:
    """``rows`` are the given rows with their place in the tree of their source, ``tiers`` the block tops above them,
    tier by tier, ``nodes (tree, level, place, digest)`` all nodes above the rows. The tree over all sources is named ''."""

    rows: DataFrame
    tiers: list[tuple[DataFrame, bool]]
    nodes: DataFrame


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each as its length in bytes, a colon and its text; ``-`` stands for null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def joined(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def levels_of(nodes: list[str], size: int) -> list[list[str]]:
    """The levels of a block with the lowest-level digests ``nodes``, in a tree with ``size`` nodes at that level."""
    levels = [nodes]
    while size > 1 and len(levels) <= LEVELS:
        levels.append([joined(levels[-1][k : k + FAN]) for k in range(0, len(levels[-1]), FAN)])
        size = -(-size // FAN)
    return levels


def grow(table: pa.Table, level: int) -> pa.Table:
    """All nodes above those of one block, and its top, which is a node of the next tier."""
    table = table.sort_by("place")
    tree, size, block = (table.column(c)[0].as_py() for c in ("tree", "size", "block"))
    levels = levels_of(table.column("digest").to_pylist(), size)
    made = [(tree, level + k, block * FAN ** (LEVELS - k) + i, digest, False) for k, row in enumerate(levels) if k for i, digest in enumerate(row)]
    made.append((tree, level + len(levels) - 1, block, levels[-1][0], True))
    return pa.table(dict(zip(("tree", "level", "place", "digest", "top"), zip(*made))),
                    pa.schema([("tree", pa.string()), ("level", pa.int32()), ("place", pa.int64()), ("digest", pa.string()), ("top", pa.bool_())]))


def paths(table: pa.Table, above: pa.Table) -> tuple[pa.Table, list[list[dict]]]:
    """The nodes of a block in order, and for each the digests ``before`` and ``after`` it and its ancestors, up to the root."""
    table = table.sort_by("place")
    levels = levels_of(table.column("digest").to_pylist(), table.column("size")[0].as_py())
    found = [above.column("path")[0].as_py()]
    for row in reversed(levels[:-1]):
        runs = [row[k : k + FAN] for k in range(0, len(row), FAN)]
        found = [[{"before": "".join(run[:i]), "after": "".join(run[i + 1 :])}, *up] for run, up in zip(runs, found) for i in range(len(run))]
    return table, found


def path_above(subroots: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Gives the path above every block of the tier below. ``subroots`` says that the nodes are the roots of sources."""

    def hand_down(table: pa.Table, above: pa.Table) -> pa.Table:
        table, found = paths(table, above)
        subroot, root = (above.column(c)[0].as_py() for c in ("subroot", "root"))
        return pa.table({"tree": table.column("tree_below"), "block": table.column("block_below"),
                         "path": pa.array(found, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))),
                         "subroot": table.column("digest") if subroots else pa.array([subroot] * len(found), pa.string()),
                         "root": pa.array([root] * len(found), pa.string())})

    return hand_down


def copy_paths(table: pa.Table, above: pa.Table) -> pa.Table:
    """Proof of every row of a block, and the version of each changed one: the copied nodes from its parent to the root."""
    table, found = paths(table, above)
    subroot, root = (above.column(c)[0].as_py() for c in ("subroot", "root"))
    proofs, versions = [], []
    for leaf, now, path in zip(table.column("digest").to_pylist(), table.column("current").to_pylist(), found):
        proofs.append(sha256("".join(step["before"] + step["after"] for step in path).encode()).hexdigest())
        copied = None
        if now != leaf:
            copied = []
            for step in path:
                copied.append(joined([step["before"], copied[-1] if copied else now or "", step["after"]]))
        versions.append(copied)
    # A dataset of a single row has no nodes above it: the row's digest is the root.
    folded = [root if v is None else v[-1] if v else now for v, now in zip(versions, table.column("current").to_pylist())]
    rows = len(found)
    return pa.table({"doc_id": table.column("doc_id"), "leaf": table.column("digest"), "subroot": pa.array([subroot] * rows, pa.string()),
                     "root": pa.array([root] * rows, pa.string()), "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string()),
                     "verified": pa.array([f == root for f in folded], pa.bool_()), "copied_nodes": pa.array(versions, pa.list_(pa.string()))})


def blocks(frame: DataFrame) -> DataFrame:
    return frame.withColumn("block", F.expr(f"place div {BLOCK}"))


def next_tier(frame: DataFrame, level: int) -> tuple[DataFrame, DataFrame]:
    """The tops of all blocks of ``frame`` as a tier of their own, and all nodes above ``frame``."""
    nodes = cut(blocks(frame).select("tree", "block", "place", "size", "digest").groupBy("tree", "block").applyInArrow(
        lambda table: grow(table, level), "tree string, level int, place long, digest string, top boolean"))
    sizes = frame.select("tree", F.expr(f"(size + {BLOCK - 1}) div {BLOCK}").alias("size")).distinct()
    tops = nodes.where("top").join(sizes, "tree").select(
        "tree", "place", "size", "digest", F.col("tree").alias("tree_below"), F.col("place").alias("block_below"))
    return tops, nodes.where("not top").drop("top")


def build_manifest(rows: DataFrame) -> Manifest:
    """The trees over ``rows (doc_id, source, digest, ...)``, ordered by source (null first), then id.

    Rows that repeat an id are leaves of their own, in the order of their digests. Without rows there are no nodes."""
    # A source's name in the tree sorts like the source itself, null before all others.
    named = cut(rows.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("-"))).drop("source"))
    ranked = global_row_number(named, [F.col("tree"), F.col("doc_id"), F.col("digest")])
    sizes = cut(ranked.groupBy("tree").agg(F.min("row_number").alias("first"), F.count("*").alias("size")))
    placed = ranked.join(sizes, "tree").withColumn("place", F.col("row_number") - F.col("first")).drop("row_number", "first")
    trees, largest = sizes.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    tiers, nodes, frame, level = [], None, placed, 0
    for subroots, size in ((False, largest), (True, trees)):
        if subroots:
            frame = global_row_number(frame.select("tree", "digest"), [F.col("tree")], name="place").select(
                F.lit("").alias("tree"), "place", F.lit(trees).cast("long").alias("size"), "digest", F.col("tree").alias("tree_below"), F.lit(0).cast("long").alias("block_below"))
            tiers[-1], level = (frame, True), 0
        while True:
            frame, made = next_tier(frame, level)
            nodes = made if nodes is None else nodes.union(made)
            tiers.append((frame, False))
            size, level = -(-size // BLOCK), level + LEVELS
            if size <= 1:
                break
    return Manifest(placed, tiers, nodes)


def row_versions(manifest: Manifest) -> DataFrame:
    """One row per row of the manifest: ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified, copied_nodes``.

    The manifest's rows need a column ``current``, the row's digest as found now. Where it differs from the
    recorded ``digest``, the row has a version: ``copied_nodes`` are its new nodes, parent first, and ``folded_root`` is its root.
    All other rows belong to the first version. A null ``current`` marks a row that is gone, which never verifies."""
    above = manifest.tiers[-1][0].select(
        "tree", F.lit(0).cast("long").alias("block"), F.expr("cast(array() as array<struct<before:string,after:string>>)").alias("path"),
        F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for tier, subroots in reversed(manifest.tiers[:-1]):
        above = blocks(tier).groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
            path_above(subroots), f"tree string, block long, {PATH}, subroot string, root string")
    return blocks(manifest.rows).groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        copy_paths, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean, copied_nodes array<string>")


def audit(rows: DataFrame) -> DataFrame:
    """``row_versions`` of a manifest built from ``rows (doc_id, source, digest, current)``."""
    return row_versions(build_manifest(rows))
