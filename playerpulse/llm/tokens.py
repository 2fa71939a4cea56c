"""Token ids of whole Arrow batches, encoding recurring words once.

Byte-level and word-end BPE tokenizers first split a text into words, and no merge crosses such a
split. So a text may be cut at places where these tokenizers always split, each part looked up by
its hash among the parts met before, and only new parts encoded. The ids strung together equal those
of the whole text, several times faster.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from playerpulse.llm.words import hash_ranges, text_bytes

#: Slots of a worker's memory of parts, and ids it holds before it starts afresh.
SLOTS, REMEMBERED_IDS = 1 << 21, 12_000_000
BYTE = np.arange(256)
LETTER = ((BYTE | 32) >= 97) & ((BYTE | 32) <= 122)
PLAIN = (BYTE > 32) & (BYTE < 127)
#: ASCII marks that end a run of letters; an apostrophe may belong to a contraction.
MARK = PLAIN & ~LETTER & ~((BYTE >= 48) & (BYTE <= 57)) & (BYTE != 39)
#: First bytes of characters that are surely no white space.
VISIBLE = PLAIN | ((BYTE >= 0xC3) & (BYTE <= 0xF4) & ~np.isin(BYTE, [0xE1, 0xE2, 0xE3, 0xEF]))


def part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where parts begin: before a space that a visible character follows, at a mark after a letter,
    after a single line break, and at each text."""
    before = np.concatenate([[0, 0], data])
    after = np.append(VISIBLE[data[1:]], False)
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    begins = (data == 32) & after
    begins |= LETTER[before[1:-1]] & MARK[data]
    begins |= (before[1:-1] == 10) & PLAIN[before[:-2]] & VISIBLE[data]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    return begins


class Encoder:
    """Encodes Arrow text arrays with the tokenizer file at ``path``."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = {token.content.encode(): i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self._forget()

    def _forget(self) -> None:
        self.hash = np.zeros(SLOTS, dtype=np.uint64)
        self.begin, self.size = np.zeros(SLOTS, dtype=np.int64), np.zeros(SLOTS, dtype=np.int64)
        self.ids = np.zeros(0, dtype="<u4")

    def _encode(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and sizes of ``parts``. A special token between parts keeps them apart in one call."""
        mark, number = next(iter(self.special.items()), (None, None))
        if mark is None or any(token in part for token in self.special for part in parts):
            found = self.tokenizer.encode_batch_fast([part.decode() for part in parts], add_special_tokens=False)
            return np.array([i for x in found for i in x.ids], dtype="<u4"), np.array([len(x.ids) for x in found], dtype=np.int64)
        groups = [mark.join(parts[i : i + 500]) + mark for i in range(0, len(parts), 500)]
        ids = np.concatenate([np.array(x.ids, dtype="<u4") for x in self.tokenizer.encode_batch_fast(
            [group.decode() for group in groups], add_special_tokens=False)])
        ends = np.flatnonzero(ids == number)
        return ids[ids != number], np.diff(ends, prepend=-1) - 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each text has; null counts as empty."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, dtype="<u4"), np.zeros(len(texts), dtype=np.int64)
        begins = part_starts(data, offsets)
        raw = data.tobytes()
        whole = set()
        for token in self.special:
            at = raw.find(token)
            while at >= 0:
                row = int(np.searchsorted(offsets, at, side="right")) - 1
                begins[offsets[row] + 1 : offsets[row + 1]] = False
                whole.add(int(offsets[row]))
                at = raw.find(token, int(offsets[row + 1]))
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(data))
        key = hash_ranges(data, start, end)
        slot = (key & np.uint64(SLOTS - 1)).astype(np.int64)
        begin, size = self.begin[slot], self.size[slot]
        missing = np.flatnonzero(self.hash[slot] != key)
        ids = self.ids
        if len(missing):
            _, first, back = np.unique(key[missing], return_index=True, return_inverse=True)
            first = missing[first]
            odd = np.isin(start[first], list(whole))
            new = np.concatenate([first[~odd], first[odd]])
            rank = np.empty(len(new), dtype=np.int64)
            rank[np.concatenate([np.flatnonzero(~odd), np.flatnonzero(odd)])] = np.arange(len(new))
            made = [self._encode([raw[a:b] for a, b in zip(start[some].tolist(), end[some].tolist())])
                    for some in (first[~odd], first[odd]) if len(some)]
            sizes = np.concatenate([x for _, x in made])
            places = len(ids) + np.cumsum(sizes) - sizes
            ids = np.concatenate([ids, *(x for x, _ in made)])
            begin[missing], size[missing] = places[rank[back]], sizes[rank[back]]
            if len(ids) > REMEMBERED_IDS:
                self._forget()
            else:
                self.ids = ids
                self.hash[slot[new]], self.begin[slot[new]], self.size[slot[new]] = key[new], places, sizes
        stop = np.cumsum(size)
        out = ids[np.repeat(begin - stop + size, size) + np.arange(stop[-1])]
        return out, np.diff(np.append(0, stop)[np.searchsorted(start, offsets)])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder for ``path``, kept between the tasks of a Python worker."""
    return Encoder(path)


def tokenizer_file(name: str) -> str:
    """The file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
