"""Near duplicates by odd sketches against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from playerpulse.llm.odd_sketches import BITS, HASHES, most_differing, near_duplicates, signatures

FIELDS = "doc_id long, text string, vertex string, band long"


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(rows, n, percent):
    sets = {doc: shingles(text, n) for doc, text in rows if doc is not None}
    smallest = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if smallest[b] < smallest[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    smallest[a], changed = smallest[b], True
    return {doc: (len(sets[doc]), smallest[doc], smallest[doc] == doc) for doc in sets}


def family(rng, first, members, changes):
    """Texts that differ from one made-up text in up to ``changes`` words."""
    base = [f"w{rng.randrange(5000)}" for _ in range(120)]
    for i in range(members):
        words = list(base)
        for at in rng.sample(range(120), rng.randrange(changes + 1)):
            words[at] = f"v{rng.randrange(5000)}"
        yield first + i, " ".join(words)


@pytest.mark.parametrize("n, percent", [(2, 80), (5, 80), (1, 60)])
def test_equals_comparison_of_all_pairs(spark, n, percent):
    rng = random.Random(n)
    rows = [*family(rng, 0, 60, 9), *family(rng, 100, 40, 25), *((i, " ".join(rng.choices("abcdef", k=rng.randrange(6)))) for i in range(200, 260)),
            (300, None), (301, ""), (302, " \n\t"), (303, "One"), (304, "one"), (305, "ONE  two"), (306, "one two"), (-7, "one two"), (307, "é " * 30_000)]
    rng.shuffle(rows)
    frame = spark.createDataFrame([(*row, "clash", 1) for row in rows], FIELDS)
    found = near_duplicates(frame, n=n, similarity=str(percent / 100)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected(rows, n, percent)
    assert len(found) == len(rows)


def test_repeated_and_missing_ids(spark):
    rows = [(None, "a b c", "", 0), (None, "a b c", "", 0), (5, "a b c", "", 0), (5, "x y z", "", 0), (4, "x y z", "", 0), (6, "a b c", "", 0)]
    found = sorted(map(repr, (tuple(r) for r in near_duplicates(spark.createDataFrame(rows, FIELDS), n=1).collect())))
    assert found == sorted(map(repr, [(None, 3, None, True)] * 2 + [(5, 3, 5, True), (5, 3, 4, False), (4, 3, 4, True), (6, 3, 5, False)]))


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], FIELDS)).count() == 0


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    for share in (0.7, 0.8, 0.9, 0.97):
        grams = rng.integers(1 << 62, size=4000)
        apart = round(4000 * (1 - share) / (1 + share))
        sets = [grams[: 4000 - apart], grams[apart:]]
        row = np.repeat([0, 1], [len(s) for s in sets])
        bits = np.bitwise_count(np.bitwise_xor(*signatures(row, np.concatenate(sets), 2)[1])).sum()
        estimate = 1 + np.log(1 - 2 * bits / BITS) / np.log(1 - 2 / BITS) / -2 / HASHES
        assert abs(estimate - share) < 0.12
        assert bits <= most_differing(share)
