"""Quality filter: plain text rules and a calibrated classifier on hashed word and character n-grams.

The classifier is a logistic regression on the mean weight of a text's hashed words, word pairs and
character triples. It is fitted on a bounded sample of labelled rows, calibrated on rows held out
from the fit, and scores all documents in Arrow batches against fixed thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.llm.shared import map_arrow
from playerpulse.llm.words import Words, chunks, hash_ranges, mix, ngrams, text_bytes, words_of

#: Labelled rows that the classifier is fitted and calibrated on, at most.
TRAINING_ROWS = 3000
FEATURES = 1 << 17
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Texts below this calibrated probability of good quality are rejected.
MIN_PROBABILITY = 0.3
SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def probability(self, score: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -30, 30)))


def text_features(texts: pa.Array, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Row and hashed feature of every word, word pair and character triple."""
    points = np.frombuffer("".join(t or "" for t in texts.to_pylist()).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    data, offsets = text_bytes(texts)
    row = np.searchsorted(offsets, np.flatnonzero((data & 0xC0) != 0x80), side="right") - 1
    code = points.astype(np.uint64)
    triple = mix(code[:-2] | code[1:-1] << np.uint64(21) | code[2:] << np.uint64(42)) if len(code) > 2 else code[:0]
    whole = row[: len(triple)] == row[2:] if len(triple) else np.zeros(0, dtype=bool)
    pair_row, pair = ngrams(words, 2)
    last = np.uint64(FEATURES - 1)
    return [(words.row, (mix(words.hash + np.uint64(1)) & last).astype(np.int64)),
            (pair_row, (mix(pair + np.uint64(2)) & last).astype(np.int64)),
            (row[: len(triple)][whole], (mix(triple[whole] + np.uint64(3)) & last).astype(np.int64))]


def text_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Per text: words, characters in words, symbols, repeated lines, words in repeated triples."""
    data, offsets = text_bytes(texts)
    n = words.rows
    leads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    word_chars = np.bincount(words.row, leads[words.end] - leads[words.start], n).astype(np.int64)
    symbols = np.concatenate([[0], np.cumsum(SYMBOL[data])])
    breaks = np.flatnonzero(data == 10)
    number = np.searchsorted(breaks, words.start)
    first = np.ones(len(number), dtype=bool)
    first[1:] = (number[1:] != number[:-1]) | (words.row[1:] != words.row[:-1])
    line_row, number = words.row[first], number[first]
    start = np.maximum(offsets[line_row], np.append(-1, breaks)[number] + 1)
    line = hash_ranges(data, start, np.minimum(offsets[line_row + 1], np.append(breaks, len(data))[number]))
    order = np.lexsort((line, line_row))
    again = (line_row[order][1:] == line_row[order][:-1]) & (line[order][1:] == line[order][:-1])
    dup_lines = np.bincount(line_row[order][1:][again], minlength=n)
    gram_row, gram = ngrams(words, 3)
    at = np.flatnonzero(words.row[: max(0, len(words.row) - 2)] == words.row[2:])
    order = np.lexsort((gram, gram_row))
    same = (gram_row[order][1:] == gram_row[order][:-1]) & (gram[order][1:] == gram[order][:-1])
    twice = np.zeros(len(gram), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    repeated = np.zeros(len(words.row), dtype=bool)
    for k in range(3):
        repeated[at[twice] + k] = True
    return {"n_words": words.per_row(), "word_chars": word_chars, "n_symbols": symbols[offsets[1:]] - symbols[offsets[:-1]],
            "n_dup_lines": dup_lines, "n_repeat_words": np.bincount(words.row[repeated], minlength=n)}


def score_texts(model: QualityModel, features: list[tuple[np.ndarray, np.ndarray]], rows: int) -> np.ndarray:
    score = np.full(rows, model.bias)
    for row, feature in features:
        score += np.bincount(row, model.weights[feature], rows) / np.maximum(np.bincount(row, minlength=rows), 1)
    return score


def judge(texts: pa.Array, model: QualityModel | None) -> dict[str, np.ndarray]:
    """Counts, rule verdict, probability of good quality and final verdict of every text."""
    words = words_of(texts, lower=False)
    out = text_counts(texts, words)
    failed = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"])
    good = np.ones(len(texts))
    if model is not None:
        good = model.probability(score_texts(model, text_features(texts, words), len(texts)))
    return out | {"base_failed": failed, "probability": good, "kept": ~failed & (good >= MIN_PROBABILITY)}


def fit(row: np.ndarray, feature: np.ndarray, value: np.ndarray, good: np.ndarray, passes: int = 80) -> tuple[np.ndarray, float]:
    """Logistic regression by full-batch adaptive steps, both classes weighing the same."""
    weights, bias, n = np.zeros(FEATURES), 0.0, len(good)
    balance = np.where(good, 0.5 / max(good.sum(), 1), 0.5 / max((~good).sum(), 1))
    mean, spread = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for step in range(1, passes + 1):
        score = bias + np.bincount(row, weights[feature] * value, n)
        error = balance * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - good)
        slope = np.append(np.bincount(feature, error[row] * value, FEATURES) + 1e-7 * weights, error.sum())
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        move = 0.5 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
        weights -= move[:-1]
        bias -= move[-1]
    return weights, bias


def calibrate(score: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn scores into probabilities, by Newton steps on smoothed targets."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    centre, scale = score.mean(), score.std() + 1e-9
    columns = np.stack([(score - centre) / scale, np.ones(len(score))])
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ columns, -30, 30)))
        curve = (columns * (p * (1 - p))) @ columns.T + np.eye(2) * 1e-3
        at -= np.clip(np.linalg.solve(curve, columns @ (p - target) + 1e-3 * at), -2, 2)
    return at[0] / scale, at[1] - at[0] * centre / scale


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on at most ``TRAINING_ROWS`` labelled documents, chosen by a hash of their id; every fourth
    is kept out of the fit for calibration. Without labels of both kinds there is no model, and only
    the plain rules decide. Labels that are null, or whose document is missing, are ignored."""
    chosen = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)

    def features(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in chunks(batch):
            text = part.column("text")
            found = [[], []]
            for row, feature in text_features(text, words_of(text, lower=False)):
                cell, times = np.unique(row * FEATURES + feature, return_counts=True)
                total = np.bincount(row, minlength=len(text))
                found[0].append(cell)
                found[1].append(times / total[cell // FEATURES])
            cell, value = np.concatenate(found[0]), np.concatenate(found[1]).astype(np.float32)
            order = np.argsort(cell // FEATURES, kind="stable")
            ends = np.searchsorted(cell[order] // FEATURES, np.arange(len(text) + 1))
            codes = (cell[order] % FEATURES).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("quality"), pa.array([codes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                 pa.array([value[order][a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                ["doc_id", "quality", "codes", "vals"])

    sample = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", F.col("quality").cast("int").alias("quality"), "text")
    rows = map_arrow(sample, features, "doc_id long, quality int, codes binary, vals binary").toArrow().sort_by("doc_id")
    good = rows.column("quality").to_numpy() == 1
    if good.all() or not good.any():
        return None
    sizes = [len(x.as_buffer()) // 4 for x in rows.column("codes")]
    feature = np.frombuffer(b"".join(rows.column("codes").to_pylist()), dtype="<u4").astype(np.int32)
    value = np.frombuffer(b"".join(rows.column("vals").to_pylist()), dtype="<f4")
    row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    held = np.arange(len(good)) % 4 == 3
    if good[held].all() or not good[held].any() or good[~held].all() or not good[~held].any():
        held = np.zeros(len(good), dtype=bool)
    place = np.cumsum(~held) - 1
    inside = ~held[row]
    weights, bias = fit(place[row[inside]], feature[inside], value[inside], good[~held])
    score = bias + np.bincount(row, weights[feature] * value, len(good))
    check = held if held.any() else ~held
    return QualityModel(weights.astype(np.float32), bias, *calibrate(score[check], good[check]))


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its id, text counts, ``base_failed``, the calibrated ``probability``
    of good quality and ``kept``. Null counts as an empty text, which has too few words and is not
    kept. Repeated rows get equal verdicts; other columns are ignored."""
    model = docs.sparkSession.sparkContext.broadcast(train_quality(docs, labels))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    names = ["doc_id", *counts, "base_failed", "kept", "probability"]

    def verdicts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in chunks(batch):
            found = judge(part.column("text"), model.value)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(found[k]) for k in names[1:])], names)

    return map_arrow(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), verdicts,
                     f"doc_id long, {', '.join(f'{c} long' for c in counts)}, base_failed boolean, kept boolean, probability double")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the filter keeps."""
    model = docs.sparkSession.sparkContext.broadcast(train_quality(docs, labels))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                yield part.filter(pa.array(judge(part.column("text"), model.value)["kept"]))

    return docs.mapInArrow(keep, docs.schema)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the quality verdict of every row of ``documents``, trained on ``labels``."""
    return quality_verdicts(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
