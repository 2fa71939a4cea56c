"""License notices in text, found through their rarest words.

Notices are kept as word templates with a key phrase that must occur as it stands. Counting over all
documents tells which key word of each template is rarest. Only places of these words are looked at:
each fixes where the template would begin, and the text around is compared word by word at the same
relative positions, rare words weighing more.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Phrases that name a license by themselves.
PHRASES = [("mit", "[under the mit license]"), ("apache-2", "[apache license version 2]"), ("cc-by-nc", "[cc by nc]")]
#: Usual notices; the key phrase stands in brackets.
NOTICES = [
    ("mit", "[permission is hereby granted free of charge] to any person obtaining a copy"),
    ("mit", "spdx license identifier [mit]"),
    ("apache-2", "spdx license identifier [apache 2]"),
    ("gpl-2", "spdx license identifier [gpl 2]"),
    ("gpl-3", "spdx license identifier [gpl 3]"),
    ("lgpl", "spdx license identifier [lgpl]"),
    ("agpl-3", "spdx license identifier [agpl 3]"),
    ("mpl-2", "spdx license identifier [mpl 2]"),
    ("bsd", "spdx license identifier [bsd]"),
    ("bsd", "spdx license identifier [0bsd]"),
    ("isc", "spdx license identifier [isc]"),
    ("zlib", "spdx license identifier [zlib]"),
    ("bsl-1", "spdx license identifier [bsl 1]"),
    ("epl", "spdx license identifier [epl]"),
    ("eupl", "spdx license identifier [eupl]"),
    ("unlicense", "spdx license identifier [unlicense]"),
    ("cc0", "spdx license identifier [cc0]"),
    ("cc-by", "spdx license identifier [cc by 4]"),
    ("cc-by-sa", "spdx license identifier [cc by sa]"),
    ("isc", "[permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted]"),
    ("isc", "[permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted]"),
    ("bsl-1", "distributed under the [boost software license version 1]"),
    ("epl", "made available under the terms of the [eclipse public license]"),
    ("eupl", "licensed under the [eupl]"),
    ("eupl", "licensed under the [european union public licence]"),
    ("unlicense", "this is free and unencumbered software [released into the public domain]"),
    ("cc0", "dedicated to the public domain under [cc0]"),
    ("cc-by-sa", "creative commons [attribution sharealike]"),
    ("cc-by-sa", "creative commons [attribution share alike]"),
    ("cc-by", "licensed under a [creative commons attribution 4 0 international]"),
    ("gpl-2", "under the terms of the [gnu general public license version 2]"),
    ("gpl-3", "licensed under the [gnu general public license version 3]"),
    ("gpl-2", "under the terms of the [gnu general public license as published by the free software foundation either version 2 of the license]"),
    ("gpl-2", "under the terms of the [gnu general public license as published by the free software foundation version 2 of the license]"),
    ("gpl-3", "under the terms of the [gnu general public license as published by the free software foundation either version 3 of the license]"),
    ("gpl-3", "under the terms of the [gnu general public license as published by the free software foundation version 3 of the license]"),
    ("agpl-3", "licensed under the [gnu affero general public license]"),
    ("lgpl", "licensed under the [gnu lesser general public license]"),
    ("mpl-2", "subject to the terms of the [mozilla public license] v 2"),
    ("bsd", "[redistribution and use in source and binary forms] with or without modification"),
    ("cc-by-sa", "licensed under [cc by sa]"),
    ("cc-by-nc", "creative commons [attribution noncommercial]"),
]
#: Least weighted share of a template's words that must stand at their places.
SHARE = 0.6


@dataclass(frozen=True)
class Template:
    label: str
    words: list[str]
    key: tuple[int, int]


def template(label: str, text: str) -> Template:
    before, key, after = text.replace("]", "[").split("[")
    first = len(before.split())
    return Template(label, [*before.split(), *key.split(), *after.split()], (first, first + len(key.split())))


def words_in(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def word_weights(words: DataFrame, templates: list[Template]) -> dict[str, float]:
    """Inverse document frequency of every template word over ``words (words)``."""
    wanted = sorted({word for t in templates for word in t.words})
    held = words.select(F.explode(F.concat(F.array_intersect("words", F.array(*map(F.lit, wanted))), F.array(F.lit("")))).alias("word"))
    counts = dict(held.groupBy("word").count().collect())
    return {word: math.log1p(counts.get("", 0) / (1 + counts.get(word, 0))) + 0.01 for word in wanted}


def template_index(templates: list[Template], weights: dict[str, float]) -> Column:
    """``templates`` as one constant array, each with the rarest word of its key phrase, by which it is looked up."""
    rows = []
    for t in templates:
        first, end = t.key
        rows.append({"label": t.label, "words": t.words, "weights": [weights[word] for word in t.words], "first": first, "phrase": t.words[first:end],
                     "anchor": max(range(first, end), key=lambda i: weights[t.words[i]])})
    return F.from_json(F.lit(json.dumps(rows)), "array<struct<label:string,words:array<string>,weights:array<double>,first:int,phrase:array<string>,anchor:int>>")


def places(templates: Column) -> Column:
    """``label, start, share`` of each place where a template stands, from the ``hits (word, at)`` of the anchors."""

    def total(weights: Column) -> Column:
        return F.aggregate(weights, F.lit(0.0), lambda sum_, x: sum_ + x)

    def of(t: Column) -> Column:
        near = F.filter("hits", lambda h: (h["word"] == F.get(t["words"], t["anchor"])) & (h["at"] >= t["anchor"] - t["first"]))
        exact = F.filter(near, lambda h: F.slice("words", h["at"] - t["anchor"] + t["first"] + 1, F.size(t["phrase"])) == t["phrase"])

        def share(h: Column) -> Column:
            held = F.transform(t["weights"], lambda x, i: F.when(F.get("words", h["at"] - t["anchor"] + i) == F.get(t["words"], i), x).otherwise(0.0))
            return total(held) / total(t["weights"])

        return F.transform(exact, lambda h: F.struct(t["label"].alias("label"), (h["at"] - t["anchor"]).cast("long").alias("start"), share(h).alias("share")))

    known = F.filter(templates, lambda t: F.exists("hits", lambda h: h["word"] == F.get(t["words"], t["anchor"])))
    return F.filter(F.flatten(F.transform(known, of)), lambda x: x["share"] >= SHARE)


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_words, phrases, notices``; the last two are arrays of
    ``label, start, share`` with the word a place begins at and how much of the template stands there.

    Null and empty texts have no words. Repeated rows are reported alike. Other columns are ignored.
    """
    phrases, notices = [[template(*x) for x in group] for group in (PHRASES, NOTICES)]
    words = docs.select(F.col("doc_id").cast("long").alias("doc_id"), words_in(F.col("text")).alias("words"))
    weights = word_weights(words, phrases + notices)
    anchors = sorted({max(t.words[slice(*t.key)], key=weights.get) for t in phrases + notices})
    at = F.transform("words", lambda word, i: F.when(word.isin(anchors), F.struct(word.alias("word"), i.alias("at"))))
    hits = words.withColumn("hits", F.filter(at, lambda h: h.isNotNull()))

    return hits.select("doc_id", F.size("words").cast("long").alias("n_words"),
                       places(template_index(phrases, weights)).alias("phrases"), places(template_index(notices, weights)).alias("notices"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and labels of every row of ``documents``."""
    found = find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def labels(*columns: str) -> Column:
        every = F.concat(*(F.transform(c, lambda x: x["label"]) for c in columns))
        return F.array_join(F.array_sort(F.array_distinct(every)), ",")

    starts = F.transform("phrases", lambda x: x["start"])
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("phrases").alias("base_labels"), labels("phrases", "notices").alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.array_max(F.transform(F.concat("phrases", "notices"), lambda x: x["share"])), F.lit(0.0))).alias("score"))
