"""The dataset manifest against trees built row by row in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from playerpulse.llm.manifest import audit, build_manifest, row_digest, row_versions

FIELDS = "doc_id long, source string, text string, found string"


def joined(*digests):
    return sha256("".join(digests).encode()).hexdigest()


def leaf(*values):
    return joined(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([joined(*levels[-1][k : k + 16]) for k in range(0, len(levels[-1]), 16)])
    return levels


def siblings(levels, i):
    for level in levels[:-1]:
        begin = i // 16 * 16
        yield level[begin:i], level[i + 1 : begin + 16]
        i //= 16


def expected(rows):
    """(id, leaf, subroot, root, proof, folded root) of every row, and all nodes above the rows."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted(((r[0] is not None, r[0] or 0, leaf(r[0], r[2]), leaf(r[0], r[3]), r[0]) for r in rows if r[1] == s)) for s in sources}
    trees = {s: tree([r[2] for r in own[s]]) for s in sources}
    top = tree([trees[s][-1][0] for s in sources])
    out = []
    for j, s in enumerate(sources):
        for i, (_, _, digest, now, doc_id) in enumerate(own[s]):
            path = [*siblings(trees[s], i), *siblings(top, j)]
            for before, after in path:
                now = joined(*before, now, *after)
            proof = joined(*(d for before, after in path for d in (*before, *after)))
            out.append((doc_id, digest, trees[s][-1][0], top[-1][0], proof, now))
    nodes = sum(len(level) for levels in (*trees.values(), top) for level in levels[1:])
    return out, nodes


def digests(spark, rows):
    return spark.createDataFrame(rows, FIELDS).select(
        "doc_id", "source", row_digest(F.col("doc_id"), F.col("text")).alias("digest"), row_digest(F.col("doc_id"), F.col("found")).alias("current"))


CASES = {
    "one row": [(1, "a", "x", "y")],
    "one source": [(i, "a", f"text {i}", f"text {i % 7}") for i in range(40)],
    "odd rows": [(None, None, None, None), (3, None, "ü", "u"), (3, None, "ü", "ü"), (3, None, None, ""), (2, "", "", ""), (9, "é", "x" * 5000, "x"), (1, "z", "a", "a")],
    "many sources": [(i, f"s{i % 19}", "t", "t" if i % 3 else "T") for i in range(400)],
    "several blocks": [(i, "hot" if i % 50 else "cold", str(i), str(i - i % 9)) for i in range(4500)],
}


@pytest.mark.parametrize("name", CASES)
def test_equals_trees_built_row_by_row(spark, name):
    rows = CASES[name]
    manifest = build_manifest(digests(spark, rows))
    found = row_versions(manifest).collect()
    want, nodes = expected(rows)
    assert sorted(map(repr, (tuple(r)[:6] for r in found))) == sorted(map(repr, want))
    assert all(r.verified == (r.folded_root == r.root) for r in found)
    assert manifest.nodes.count() == nodes


def test_a_version_copies_only_the_path_to_the_root(spark):
    found = {r.doc_id: r for r in audit(digests(spark, CASES["several blocks"])).collect()}
    assert found[9].copied_nodes is None and found[9].verified
    changed = found[10]
    assert len(changed.copied_nodes) == 5 and changed.copied_nodes[-1] == changed.folded_root != changed.root


def test_a_row_that_is_gone_does_not_verify(spark):
    rows = digests(spark, [(1, "a", "x", "x"), (2, "a", "y", "y")])
    found = {r.doc_id: r.verified for r in audit(rows.withColumn("current", F.expr("if(doc_id = 2, null, current)"))).collect()}
    assert found == {1: True, 2: False}


def test_no_rows(spark):
    assert audit(digests(spark, [])).count() == 0
