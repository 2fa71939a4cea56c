"""Words, word hashes and word n-grams of whole Arrow batches, computed column-wise.

A word is a run of characters other than ASCII white space, or, for ``PUNCTUATION``, other than any
ASCII character that is no letter or digit. These are single bytes in UTF-8 and never part of a
longer character, so the raw bytes of a batch can be split without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of text worked on at once, so that the numpy columns stay small. A longer text is worked on alone.
CHUNK_BYTES = 1_000_000
#: Words and lines longer than this are hashed one by one.
LONG = 4096


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a batch: row of each word in the batch, its byte range in ``data``, its hash."""

    rows: int
    data: np.ndarray
    row_ends: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def per_row(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.rows)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offsets between them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(offsets) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, eight bytes at a time over all ranges together; long ones by themselves."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    left = end - start
    out = mix(left.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    for k in np.flatnonzero(left > LONG):
        out[k] = int.from_bytes(blake2b(data[start[k] : end[k]], digest_size=8).digest(), "little")
    rows = np.flatnonzero(left <= LONG)
    at, left = start[rows], left[rows]
    while len(rows):
        unused = np.clip(8 - left, 0, 7).astype(np.uint64) * np.uint64(8)
        block = (eight[at] << unused) >> unused
        out[rows] = mix(out[rows] * np.uint64(0x9E3779B97F4A7C15) ^ block)
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return out


def words_of(texts: pa.Array, lower: bool = True, between: np.ndarray = WHITE) -> Words:
    """The words of ``texts``, separated by the bytes that ``between`` marks; ``lower`` counts
    ``A``-``Z`` as lower case."""
    data, offsets = text_bytes(texts)
    data = LOWER[data] if lower else data
    inside = ~between[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets[:-1]] = True
    first[offsets[-1]] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    start = np.flatnonzero(inside & (~before | first[:-1]))
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    end = np.flatnonzero(inside & (~after | first[1:])) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(len(texts), data, offsets, row, start, end, hash_ranges(data, start, end))


def runs(word: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` word hashes."""
    count = max(0, len(word) - n + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + word[k : k + count])
    return out


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``n`` words within a row, in text order."""
    out = runs(words.hash, n)
    count = len(out)
    whole = words.row[:count] == words.row[n - 1 : n - 1 + count]
    return words.row[:count][whole], out[whole]


def chunks(batch: pa.RecordBatch, column: str = "text", most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` holding at most ``most`` bytes of text each, or one row."""
    _, offsets = text_bytes(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[begin] + most, side="right")) - 1
        end = min(max(end, begin + 1), batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end
