"""URL filter: all wildcard rules at once in one bit-parallel automaton.

Every rule is a pattern over ``.host/path``. Site rules read host and path as the URL has them; the patterns for
unwanted hosts read the canonical host, without disguises. The patterns lie end to end in a row of machine words,
one bit per position. Reading a character shifts all bits by one, keeps those whose pattern has that
character there, and keeps the bits that wait at a wildcard; so every rule advances in the same few
operations, over a whole batch of URLs side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.llm.shared import map_arrow
from playerpulse.llm.words import text_bytes

#: Site rules: verdict, host and the beginning of the path. They fit the host and all its subdomains.
SITE_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]
#: Unwanted where no site rule fits: top-level domains, words between dots or hyphens of a host, and words anywhere in it.
BLOCKED_DOMAINS = ["xxx", "porn", "adult", "sex", "casino", "bet", "poker"]
BLOCKED_WORDS = ["spam", "porn", "xxx", "sex", "escort", "escorts", "warez", "torrent", "torrents", "keygen", "betting", "slots", "payday", "pills"]
BLOCKED_PARTS = ["casino", "viagra", "cialis", "cheap.pills", "free.download", "pornhub", "xvideos"]
#: URLs read side by side.
BATCH = 4096


@dataclass(frozen=True)
class Rule:
    """``*`` stands for any characters of the host, ``**`` for any characters at all."""

    pattern: str
    verdict: str
    name: str | None


def site_rule(verdict: str, site: str) -> Rule:
    return Rule(f"*.{site}**", verdict, site)


def standard_rules() -> list[Rule]:
    """Site rules by falling length, so that the longest that fits comes first, then host patterns."""
    sites = sorted(SITE_RULES, key=lambda rule: (-len(rule[1]), rule[1]))
    hosts = [f"*.{x}." for x in BLOCKED_DOMAINS] + [f"*.{x}.*" for x in BLOCKED_WORDS] + [f"*{x}*" for x in BLOCKED_PARTS]
    return [site_rule(*rule) for rule in sites] + [Rule(host, "block", None) for host in hosts]


def canonical_host(host: str) -> str:
    """``host`` as the unnamed rules read it: ``%`` escapes undone, in lower case, without user, port and final dot;
    a dot stands before, behind and in place of every hyphen."""
    if "%" in host:
        host = unquote(host)
    host = host.rpartition("@")[2].lower()
    name, _, port = host.rpartition(":")
    if name and (not port or port.isdecimal()):
        host = name
    return f".{host.strip('.').replace('-', '.')}."


class Automaton:
    """The packed masks of ``rules``; the first rule that fits a URL decides."""

    def __init__(self, rules: list[Rule]):
        self.rules = rules
        spans = []
        bits = 0
        for rule in rules:
            steps, waits, rest = [], {}, rule.pattern
            while rest:
                if rest.startswith("*"):
                    everywhere = rest.startswith("**")
                    waits[len(steps)] = everywhere
                    rest = rest[1 + everywhere :]
                else:
                    steps += rest[0].encode()
                    rest = rest[1:]
            spans.append((bits, steps, waits))
            bits += len(steps) + 1
        self.words = -(-bits // 64)
        self.advance = np.zeros((256, self.words), dtype=np.uint64)
        self.wait = np.zeros((256, self.words), dtype=np.uint64)
        self.begin = np.zeros(self.words, dtype=np.uint64)
        self.last = []
        for first, steps, waits in spans:
            self._set(self.begin, first)
            for place, byte in enumerate(steps):
                self._set(self.advance[byte], first + place + 1)
            for place, everywhere in waits.items():
                for byte in range(256):
                    if everywhere or byte != ord("/"):
                        self._set(self.wait[byte], first + place)
            self.last.append(first + len(steps))

    @staticmethod
    def _set(words: np.ndarray, bit: int) -> None:
        words[bit // 64] |= np.uint64(1 << bit % 64)

    def first_fit(self, texts: pa.Array) -> np.ndarray:
        """For each text the number of the first rule that fits all of it, or -1."""
        data, offsets = text_bytes(texts)
        length = np.diff(offsets)
        order = np.argsort(-length, kind="stable")
        begin, length = offsets[:-1][order], length[order]
        state = np.repeat(self.begin[None], len(order), axis=0)
        alive = np.searchsorted(-length, -np.arange(1, length.max(initial=0) + 1), side="right")
        for at, n in enumerate(alive):
            byte = data[begin[:n] + at]
            shifted = state[:n] << np.uint64(1)
            shifted[:, 1:] |= state[:n, :-1] >> np.uint64(63)
            state[:n] = shifted & self.advance[byte] | state[:n] & self.wait[byte]
        found = np.full(len(order), -1)
        for number in range(len(self.rules) - 1, -1, -1):
            bit = self.last[number]
            found[state[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1) == 1] = number
        out = np.empty_like(found)
        out[order] = found
        return out


def judge_urls(pages: DataFrame, rules: list[Rule] | None = None, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: ``id, host, path, rule, verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with ``A``-``Z`` lower-cased;
    the path from there to ``?``, ``#`` or the end. A null URL, or one without ``://``, has neither. The first named rule
    that fits ``.host/path`` decides, else the first unnamed one that fits the :func:`canonical_host`. A URL that no rule fits is allowed. Repeated rows are judged alike; other columns are ignored.
    """
    rules = rules or standard_rules()
    sites, hosts = Automaton([r for r in rules if r.name]), Automaton([r for r in rules if not r.name])
    rest = F.when(F.instr(url_col, "://") > 0, F.expr(f"substring(`{url_col}`, instr(`{url_col}`, '://') + 3)")).otherwise("")
    parts = pages.select(F.col(id_col).alias("id"), F.coalesce(rest, F.lit("")).alias("rest")).select(
        "id", F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"))

    def judge(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for begin in range(0, batch.num_rows, BATCH):
            part = batch.slice(begin, BATCH)
            host, path = part.column("host").to_pylist(), part.column("path").to_pylist()
            site = sites.first_fit(pa.array([f".{h}{p}" for h, p in zip(host, path)], pa.string()))
            other = hosts.first_fit(pa.array(map(canonical_host, host), pa.string()))
            chosen = [sites.rules[a] if a >= 0 else hosts.rules[b] if b >= 0 else None for a, b in zip(site, other)]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array([r and r.name for r in chosen], pa.string()), pa.array([r.verdict if r else "allow" for r in chosen], pa.string())],
                [id_col, "host", "path", "rule", "verdict"])

    return map_arrow(parts, judge, f"`{id_col}` {dict(pages.dtypes)[id_col]}, host string, path string, rule string, verdict string")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every URL in ``pages``."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
