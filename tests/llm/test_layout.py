import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playerpulse.llm import packing, sharding, token_files, tokens, urls
from playerpulse.sources.store import TableStore
from tests.llm.helpers import ODD_TEXTS, documents, prose

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json"]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encoding_in_parts_equals_encoding_whole_texts(name):
    rng = random.Random(5)
    signs = [*"ab AB\n\t.,'$<|1٣é漢🙂\r\x1c\x85  ́​", "  ", "<|endoftext|>", "don't", " the", "Σς"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 30))) for _ in range(3000)] + ODD_TEXTS
    made = tokens.Encoder(tokens.tokenizer_file(name))
    for _ in range(2):
        ids, sizes = made.encode(pa.array(texts))
        ends = np.cumsum(sizes)
        for text, a, b in zip(texts, ends - sizes, ends):
            assert ids[a:b].tolist() == made.tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("ranked", [packing.RANKED, 3])
def test_packing_keeps_every_token_and_nearly_fills_the_sequences(spark, monkeypatch, ranked):
    monkeypatch.setattr(packing, "RANKED", ranked)
    texts = [*ODD_TEXTS, *(prose(i, 5 + 7 * (i % 40)) for i in range(300)), prose(999, 3000)]
    rows = packing.pack_documents(documents(spark, texts), capacity=512).collect()
    encode = tokens.Encoder(tokens.tokenizer_file(TOKENIZERS[0])).tokenizer.encode
    for i, text in enumerate(texts):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        pieces = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert sum(p[2] for p in pieces) == len(ids) and all(p[2] == 512 for p in pieces[1:])
        assert all(zlib.crc32(ids[start : start + n].tobytes()) == crc for _, start, n, crc in pieces)
        assert b"".join(r.ids for r in sorted(rows, key=lambda r: r.piece) if r.doc_id == i) == ids.tobytes()
    held = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == held.get(r.sequence_id, 0)
        held[r.sequence_id] = r.offset + r.length
    assert max(held.values()) <= 512 and len(held) <= 1.05 * sum(held.values()) / 512 + 1
    assert packing.pack_documents(documents(spark, [])).count() == 0


@pytest.mark.parametrize("high", [1, 2, 700, 2**32])
def test_segments_give_back_every_id(high):
    rng = np.random.default_rng(high)
    for n in (0, 1, 127, 128, 5000):
        ids = rng.integers(0, high, n).astype("<u4")
        ids[rng.random(n) < 0.03] = 2**32 - 1
        segment = token_files.Segment(token_files.encode_segment(ids, np.array([n])))
        assert (segment.ids() == ids).all()
        assert (segment.ids(n // 3, n // 2) == ids[n // 3 : n // 2]).all()


def test_token_files_hold_documents_in_order(spark, scratch):
    texts = [*ODD_TEXTS, *(prose(i, 30) for i in range(50))]
    path = f"{scratch}/token-files"
    token_files.write_tokens(documents(spark, texts).orderBy(F.desc("doc_id")), path, tokens.tokenizer_file(TOKENIZERS[1]))
    encode, start = tokens.Encoder(tokens.tokenizer_file(TOKENIZERS[1])).tokenizer.encode, 0
    for row, text in zip(token_files.read_tokens(spark, path).orderBy("doc_id").collect(), texts, strict=True):
        ids = [*encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_shards_are_even_gapless_and_change_little_when_one_is_added(spark, scratch):
    store = TableStore(spark, f"{scratch}/slot-maps")
    records = spark.range(20000).select(F.col("id").alias("key"), (F.col("id") % 97 + 1).alias("size")).union(spark.sql("SELECT CAST(null AS BIGINT), 5L"))
    first = sharding.shard_records(records, 8, store).collect()
    second = {r.key: r.shard for r in sharding.shard_records(records, 9, store).collect()}
    assert store.versions(sharding.MAP) == [0, 1]
    loads = [sum(r["size"] for r in first if r.shard == k) for k in range(8)]
    assert max(loads) <= 1.01 * min(loads)
    for k in range(8):
        assert sorted(r.slot for r in first if r.shard == k) == list(range(sum(r.shard == k for r in first)))
    moved = [second[r.key] for r in first if second[r.key] != r.shard]
    assert len(moved) < 0.2 * len(first) and moved.count(8) > 0.5 * len(moved)
    assert sharding.shard_records(records.limit(0), 3, TableStore(spark, f"{scratch}/no-slots")).count() == 0


def test_url_rules(spark):
    pages = [("https://A.example.org/es/x?q", "block"), ("http://example.org", "allow"), ("https://example.org/en/12#a", "block"), ("http://x.com/fr/1", "allow"),
             ("http://x.com/de/", "block"), ("http://spam-farm.example.net/en/", "block"), ("http://good.example.net/spam/org/", "allow"), (None, "allow"), ("no scheme", "allow"), ("", "allow")]
    frame = spark.createDataFrame([(i, url, "h") for i, (url, _) in enumerate(pages)], "page_id long, url string, host string")
    rows = urls.judge_urls(frame).orderBy("page_id").collect()
    assert [r.verdict for r in rows] == [verdict for _, verdict in pages]
    assert [r.rule for r in rows[:5]] == ["example.org/es/", None, "example.org/en/1", "com/fr/", "com/de/"]
    assert (rows[0].host, rows[0].path, rows[7].host, rows[7].path) == ("a.example.org", "/es/x", "", "")


@pytest.mark.parametrize("host, verdict", [
    ("site.xxx:80", "block"), ("site.xxx.", "block"), ("c%61sino.example.net", "block"), ("me:pw@Best-Casino.net:8080", "block"), ("cheap-pills.net", "block"),
    ("despammed.com", "allow"), ("essex.ac.uk", "allow"), ("alphabet.net", "allow"), ("[::1]:80", "allow"), ("%", "allow"), ("user@", "allow")])
def test_unwanted_hosts_are_found_behind_disguises(spark, host, verdict):
    (row,) = urls.judge_urls(spark.createDataFrame([(1, f"http://{host}/x")], "page_id long, url string")).collect()
    assert (row.verdict, row.rule, row.host) == (verdict, None, host.lower())


def test_verdicts_of_stored_pages_equal_the_rules(spark, scratch):
    rng = random.Random(4)
    parts = ["example.org", "a.", ".com", "com", "org", "/es/", "/en/1", "/fr/", "/de/", "?", "#", "/", "://", "http://", "Y", ".", "notexample.org"]
    pages = [None, "", *("http://" * (rng.random() < 0.8) + "".join(rng.choice(parts) for _ in range(rng.randint(0, 6))) for _ in range(2000))]
    spark.createDataFrame(enumerate(pages), "page_id long, url string").write.parquet(f"{scratch}/urls/pages.parquet")
    for row in urls.url_verdicts(spark, f"{scratch}/urls").collect():
        host, path = re.match(r"([^/?#]*)([^?#]*)", (pages[row.page_id] or "").partition("://")[2]).groups()
        host = host.lower()
        fits = [(len(site), site, verdict) for verdict, site in urls.SITE_RULES for name, slash, begin in [site.partition("/")]
                if f".{host}".endswith(f".{name}") and path.startswith(slash + begin)]
        assert (row.host, row.path, row.rule) == (host, path, max(fits)[1] if fits else None)
        assert row.verdict == (max(fits)[2] if fits else "allow")


def test_automaton_spans_machine_words():
    rules = [urls.Rule(f"*.{'abc' * k}.net/**", "block", str(k)) for k in range(1, 30)]
    fits = urls.Automaton(rules).first_fit(pa.array([f".x.{'abc' * k}.net/{'p' * k}" for k in range(1, 30)] + [".abcabd.net/", ""]))
    assert fits.tolist() == [*range(29), -1, -1]


def test_tokenizer_folder_comes_from_the_environment():
    assert tokens.tokenizer_file("x") == os.path.join(os.environ["TOKENIZER_DIR"], "x")
