import random

from playerpulse.llm import ngram_join
from playerpulse.llm.ngram_join import similar_documents
from playerpulse.llm.shared import connected_components
from tests.llm.helpers import ODD_TEXTS, documents, lower, prose, words


def classes_by_brute_force(texts, n, percent):
    sets = []
    for text in texts:
        w = words(lower(text))
        sets.append({tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    group, links = list(range(len(texts))), [0] * len(texts)
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return {i: (len(sets[i]), group[i], links[i]) for i in range(len(texts))}


def edited(text, seed, edits):
    rng, w = random.Random(seed), text.split()
    for _ in range(edits):
        w[rng.randrange(len(w))] = f"edit{rng.randrange(10**6)}"
    return " ".join(w)


def corpus():
    originals = [prose(i, 40 + 30 * i) for i in range(6)]
    near = [edited(text, 10 * i + k, 1 + k % 4) for i, text in enumerate(originals) for k in range(12)]
    return [*ODD_TEXTS, *originals, *near, *originals[:3], *(prose(100 + i, 60) for i in range(20))]


def found(frame):
    return {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in frame.collect()}


def test_classes_and_links_equal_brute_force(spark):
    texts = corpus()
    assert found(similar_documents(documents(spark, texts), n=3, similarity="0.9")) == classes_by_brute_force(texts, 3, 90)
    assert found(similar_documents(documents(spark, texts), n=5, similarity="0.8")) == classes_by_brute_force(texts, 5, 80)


def test_small_blocks_and_stars_find_the_same_links(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 5)
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", 700)
    monkeypatch.setattr(ngram_join, "PAIRED", 3)
    texts = corpus()
    assert found(similar_documents(documents(spark, texts), n=3, similarity="0.9")) == classes_by_brute_force(texts, 3, 90)


def test_sets_that_can_link_meet_in_one_pair_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", 3000)
    rng = random.Random(3)
    sizes = [rng.choice([20, 25, 80, 100, 125, 400, 500, 3500]) for _ in range(150)]
    rows = [(i, int(i >= 140), 1, size) for i, size in enumerate(sizes)] + [(200, 2, 1, 4), (201, 2, 1, 400)]
    met = {}
    for r in ngram_join.meetings(spark.createDataFrame(rows, "node long, component long, copies long, n long"), 4, 5).collect():
        met.setdefault((r.component, r.one, r.other), {}).setdefault(r.block, []).append(r.vertex)
    size = {node: n for node, _, _, n in rows}
    pairs = []
    for (_, one, other), held in met.items():
        assert all(sum(size[v] for v in block) <= 5 * 3500 for block in held.values())
        pairs += [(min(a, b), max(a, b)) for a in held.get(one, []) for b in held.get(other, []) if a < b or one != other]
    assert len(pairs) == len(set(pairs)) < 140 * 139 / 2
    assert {(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and a[1] == b[1] and 5 * min(a[3], b[3]) >= 4 * max(a[3], b[3])} <= set(pairs)
    assert (200, 201) in pairs


def test_lead_ngrams_are_shuffled_once(spark):
    leads = spark.createDataFrame([(v, 10, g) for v in range(6) for g in range(v, v + 3)], "vertex long, n long, gram long")
    edges = ngram_join.candidate_edges(leads, 4, 5)
    assert edges._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(gram") <= 1


def test_common_words_make_no_candidates_when_ngrams_are_too_many_to_list(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "COMMON_NGRAMS", 0)
    made, edges_of = [], ngram_join.candidate_edges
    monkeypatch.setattr(ngram_join, "candidate_edges", lambda *given: made.append(edges_of(*given)) or made[0])
    rng = random.Random(5)
    texts = [" ".join(f"own{i}x{k}" if k % 5 == 0 else rng.choice("abc") for k in range(200)) for i in range(50)]
    assert {r.n_links for r in similar_documents(documents(spark, texts), n=3, similarity="0.9").collect()} == {0}
    assert made[0].count() == 0


def test_phrases_that_many_texts_share_make_no_candidates_even_if_no_count_noticed_them(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "COUNTED_BYTES", 1)
    monkeypatch.setattr(ngram_join, "PAIRED", 3)
    made, edges_of = [], ngram_join.candidate_edges
    monkeypatch.setattr(ngram_join, "candidate_edges", lambda *given: made.append(edges_of(*given)) or made[0])
    rng = random.Random(6)
    phrases = [f"p{i} q{i} r{i}" for i in range(20)]
    texts = [" ".join(f"own{i}x{k} " + phrase for k, phrase in enumerate(rng.sample(phrases, 8))) + " " + prose(i, 80) for i in range(60)]
    assert {r.n_links for r in similar_documents(documents(spark, texts), n=3, similarity="0.9").collect()} == {0}
    assert made[0].count() == 0


def test_documents_without_id_take_no_part_and_an_empty_table_gives_no_rows(spark):
    text = prose(1, 50)
    docs = spark.createDataFrame([(None, text), (4, text), (7, text)], "doc_id long, text string")
    rows = {(r.doc_id, r.component_id) for r in similar_documents(docs).collect()}
    assert rows == {(None, None), (4, 4), (7, 4)}
    assert similar_documents(docs.limit(0)).count() == 0


def test_components_of_paths_and_rings(spark):
    edges = [(i, i + 1) for i in range(20)] + [(30, 31), (31, 32), (32, 30), (50, 50)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, 30: 30, 31: 30, 32: 30}


def test_one_row_of_each_class_stays_and_no_text_is_lost(spark):
    a, b, c = (prose(i, 80) for i in range(3))
    rows = [(5, a, "x"), (5, b, "x"), (3, b, "x"), (9, c, "x"), (9, c, "x"), (None, a + " end", "x"), (None, None, "x"), (None, None, "x"), (7, "", "x"), (8, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, marked_key_ string")
    left = sorted((r.text or "")[:400] for r in ngram_join.without_near_duplicates(docs).collect())
    assert left == sorted([a[:400], b[:400], c[:400], "", "", ""])
