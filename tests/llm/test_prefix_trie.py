"""The conversation trie against prefixes collected one by one in plain Python."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from playerpulse.llm.prefix_trie import Node, insert, prefix_trie, turn_nodes


def expected(turns, conversations=()):
    whole = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            whole[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(whole[c], key=lambda t: t[:2])) for c in {*whole, *conversations}}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(paths):
        ends[paths[c]].append(c)
        for depth in range(len(paths[c]) + 1):
            members[paths[c][:depth]].append(c)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p in members:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        for depth in range(len(p) + 1):
            leaves[p[:depth]] += children[p] == 0
            saved[p[:depth]] += (len(members[p]) - 1) * words
    return Counter((members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), children[p], leaves[p], saved[p],
                    sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p in members)


# Conversations made up for these tests.
CASES = {
    "nothing shared": ([(1, 0, "user", "hello there"), (2, 0, "user", "good day")], ()),
    "equal conversations": ([(c, t, "user", f"turn {t}") for c in range(30) for t in range(4)], ()),
    "one begins another": ([(5, t, "a", "x y z") for t in range(3)] + [(c, t, "a", "x y z") for c in (2, 9) for t in range(6)], ()),
    "odd rows": ([(1, None, None, None), (1, None, None, None), (1, 1, "", "  \n "), (2, None, "", ""), (None, 1, "user", "lost"), (3, 7, "é", "ü" * 9000)], (3, 11, 12)),
    "wide": ([(c, 0, "user", f"question {c % 300}") for c in range(700)] + [(c, 1, "bot", "answer") for c in range(0, 700, 3)], ()),
    "long": ([(c, t, "user", "tick" if t < 5000 or c else "tock") for c in range(2) for t in range(5003)], ()),
}


@pytest.mark.parametrize("name", CASES)
def test_equals_prefixes_collected_one_by_one(spark, name):
    turns, conversations = CASES[name]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    named = spark.createDataFrame([(c,) for c in conversations], "conv_id long") if conversations else None
    found = Counter(tuple(row) for row in prefix_trie(frame, named).collect())
    assert found == (long_conversations() if name == "long" else expected(turns, conversations))


def long_conversations():
    """Two conversations that agree in 5,000 one-word turns; the smaller then says something else."""
    none = sha256(b"").hexdigest()
    out = Counter()
    for depth in range(5001):
        out[0, depth, 0 if depth else None, 2, 2 if depth == 5000 else 1, 2, 5000 - max(depth - 1, 0), none] += 1
    for conv in range(2):
        for depth in range(5001, 5004):
            last = depth == 5003
            out[conv, depth, 0 if depth == 5001 else conv, 1, 0 if last else 1, 1, 0, sha256(str(conv).encode()).hexdigest() if last else none] += 1
    return out


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_nodes_grow_through_all_layouts():
    root, keys = Node(b"", (0, (9999,), 0, 0)), []
    for i in range(256):
        keys += [bytes([i]) + bytes(15), bytes([i]) + bytes(15) + bytes([255 - i]) * 16]
    for i, key in enumerate(keys):
        insert(root, key, (1, (i,), 1, 0))
    assert all(root.find(i).run[0] == i for i in range(256))
    nodes = list(turn_nodes(root, b"", 0, 0))
    assert len(nodes) == 1 + 512
    assert Counter(depth for _, _, depth, _, _ in nodes) == {0: 1, 1: 256, 2: 256}
    assert Counter(sums[0] for *_, sums in nodes) == {512: 1, 2: 256, 1: 256}
