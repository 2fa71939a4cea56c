"""Rows that the corpus tests build: ordinary texts and the odd cases every operator must take."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, slot string, row string"


def documents(spark, texts, sources=None):
    """``texts`` as documents 0, 1, ... with further columns whose names the operators also use."""
    rows = [(i, text, "en", (sources or {}).get(i, f"s{i % 5}"), None, "x", "y", "z") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(words))


ODD_TEXTS = [None, "", " ", "\n\n", "a", "é", "word", "Ünïcode wörds\tand　spaces 漢字", "x" * 5000, "same text twice", "same text twice", "🙂 🙂"]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
