"""Personal data in text, disguised or not, with its place in the source.

Plain identifiers are found as they stand. Disguised ones are first rewritten by two transducers:
one replaces look-alike characters, the other spelled numbers, ``at`` / ``dot`` disguises, character
references and invisible characters. Each
keeps a record of which source characters a rewritten piece came from, so what is found in the
rewritten text maps back to exact source positions.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.llm.domains import TOP_LEVEL_DOMAINS
from playerpulse.llm.shared import map_arrow

KINDS = ["email", "ip", "card", "phone"]
LOCAL, LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
#: Each pattern also consumes what only begins like an identifier, so a search is linear in the text.
EMAIL = re.compile(rf"{LOCAL}++(?:@{LABEL}++(?:\.{LABEL}++)++)?+")
IP = re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters, digits and signs in circles, of mathematics and in full width, which Unicode itself maps to one ASCII character.
COMPATIBLE = {c: plain for c in map(chr, [*range(0x2070, 0x2500), *range(0xFF01, 0xFF5F), *range(0x1D400, 0x1D800)])
              if len(plain := unicodedata.normalize("NFKC", c)) == 1 and plain.isascii()}
#: Look-alikes of ASCII letters, digits and marks.
LOOK_ALIKES = {
    **COMPATIBLE,
    **dict(zip("аеорсухіјѕԁһԛԝвкмнтАВЕКМНОРСТУХІЈЅ", "aeopcyxijsdhqwbkmhtABEKMHOPCTYXIJS")),
    **dict(zip("αορνικτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aopviktuxABEZHIKMNOPTYX")),
    **dict(zip("\u2010\u2011\u2012\u2013\u2014\u2212\u2024\u3002\ufe52\ufe6b", "------...@")),
    **{chr(zero + i): str(i) for zero in (0x0660, 0x06F0, 0x0966) for i in range(10)},
    **dict.fromkeys("\u00a0\u2007\u2009\u202f", " "),
}
TRANSLATION = str.maketrans(LOOK_ALIKES)
LOOK_ALIKE = frozenset(LOOK_ALIKES)
DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
TEENS = {"ten": "10", "eleven": "11", "twelve": "12", "thirteen": "13", "fourteen": "14", "fifteen": "15", "sixteen": "16", "seventeen": "17",
         "eighteen": "18", "nineteen": "19"}
TENS = {"twenty": "2", "thirty": "3", "forty": "4", "fifty": "5", "sixty": "6", "seventy": "7", "eighty": "8", "ninety": "9"}
DIGIT = "(?:" + "|".join(DIGITS) + ")"
NUMBER = rf"(?:{'|'.join(TEENS)}|(?:{'|'.join(TENS)})(?:[\s-]{{1,3}}{DIGIT}\b)?|{DIGIT})"
DOT = r"(?:\s{0,3}[\[({<]\s{0,3}(?:dot|\.)\s{0,3}[\])}>]\s{0,3}|\s{1,3}dot\s{1,3}|&(?:#0{0,5}46|#x0{0,5}2e|period);)"
AT = r"\s{0,3}[\[({<]\s{0,3}(?:at|@)\s{0,3}[\])}>]\s{0,3}|&(?:#0{0,5}64|#x0{0,5}40|commat);"
TOP_LEVEL = "(?:" + "|".join(TOP_LEVEL_DOMAINS) + ")"
#: Characters that take no room: soft hyphen, zero-width spaces and joiners, byte order mark.
INVISIBLE = "[\u00ad\u200b-\u200d\u2060\ufeff]"
#: Words before a bare ``at`` and a plainly written domain that name no mailbox: "visit us at example.com".
NO_MAILBOX = frozenset("""
    a about am an and are available be been book bought buy check click contact down download find for found free here hosted i in info information is
    it join learn listed live located look looked looking me more now of on online or order out page pages posted published purchase read register
    registered said see seen shop site sites sold store that the them these this those up us visit was we web website were with works you
    """.split())
#: What the second transducer rewrites. A bare ``at`` needs a domain with a real top level behind it.
DISGUISE = re.compile(
    rf"(?P<at>{AT}|\s{{1,3}}at\s{{1,3}}(?={LABEL}{{1,63}}(?:(?P<plain>\.)|{DOT})(?:{LABEL}{{1,63}}(?:\.|{DOT})){{0,4}}?{TOP_LEVEL}(?!{LABEL})))|(?P<dot>{DOT})"
    rf"|(?P<digits>\b(?:plus[\s-]{{1,3}})?{NUMBER}(?:[\s-]{{1,3}}{NUMBER}){{2,}}\b)|(?P<gone>{INVISIBLE}+)", re.I)
SPELLED = re.compile(rf"plus|{NUMBER}", re.I)
NUMBER_WORDS = frozenset([*DIGITS, *TEENS, *TENS])
#: Signs of a disguise in a lower-cased text.
BRACKETED = re.compile(r"[\[({<]\s{0,3}(?:at|@|dot|\.)\s{0,3}[\])}>]")
BARE_AT = re.compile(rf"at\s{{1,3}}{LABEL}{{1,63}}\.{LABEL}")
REFERENCE = re.compile(r"&(?:#0*(?:46|64)|#x0*(?:2e|40)|period|commat);")


def hides(text: str) -> bool:
    """Whether ``text`` shows signs of something to rewrite; cheaper than to look for it."""
    low = text.lower()
    return bool(
        re.search(r"dot\s", low) or BRACKETED.search(low) or BARE_AT.search(low) or "&" in low and REFERENCE.search(low)
        or not low.isascii() and re.search(INVISIBLE, low)
        # A number takes five words at least, of which punctuation can touch two.
        or sum(map(NUMBER_WORDS.__contains__, low.replace("-", " ").split())) > 2)


def digits_of(spelled: str) -> str:
    """The digits of one spelled number, ``+`` for plus."""
    first, *unit = re.split(r"[\s-]+", spelled.lower())
    if first in TENS:
        return TENS[first] + (DIGITS[unit[0]] if unit else "0")
    return DIGITS.get(first) or TEENS.get(first, "+")


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """``(kind, start, end)`` of plain identifiers, by kind, then start."""
    if "@" in text:
        yield from (("email", *m.span()) for m in EMAIL.finditer(text) if "@" in m[0])
    if not re.search("[0-9]", text):
        return
    for m in IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if len(parts) == 4 and all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            yield ("ip", *m.span())
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield ("card", *m.span())
    if "+" in text:
        yield from (("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15)


class Rewritten:
    """A text with disguises undone, and where each piece of it came from."""

    def __init__(self, text: str):
        pieces, self.new, self.old, at, length = [], [], [], 0, 0

        def add(piece: str, start: int, end: int) -> None:
            nonlocal length
            if piece:
                self.new.append(length)
                self.old.append((start, end, len(piece) == end - start))
                pieces.append(piece)
                length += len(piece)

        for m in DISGUISE.finditer(text):
            if m["plain"] and re.search(r"[^\s]*$", text[max(0, m.start() - 64) : m.start()])[0].lower() in NO_MAILBOX:
                continue
            add(text[at : m.start()], at, m.start())
            if m["digits"]:
                for word in SPELLED.finditer(text, m.start(), m.end()):
                    add(digits_of(word[0]), *word.span())
            elif not m["gone"]:
                add("@" if m["at"] else ".", *m.span())
            at = m.end()
        add(text[at:], at, len(text))
        self.text = "".join(pieces)

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source range of a range of the rewritten text."""
        first, last = bisect_right(self.new, start) - 1, bisect_right(self.new, end - 1) - 1
        a, b = self.old[first], self.old[last]
        return a[0] + (start - self.new[first] if a[2] else 0), b[0] + end - self.new[last] if b[2] else b[1]


def disguised(text: str) -> Iterator[tuple[str, int, int]]:
    """Identifiers that show only once disguises are undone, at their source positions."""
    plain = text if text.isascii() or LOOK_ALIKE.isdisjoint(text) else text.translate(TRANSLATION)
    if hides(plain):
        rewritten = Rewritten(plain)
        for kind, start, end in identifiers(rewritten.text):
            yield (kind, *rewritten.source(start, end))
        for m in DISGUISE.finditer(plain):
            if m["digits"] and 9 <= len("".join(map(digits_of, SPELLED.findall(m["digits"]))).lstrip("+")) <= 15:
                yield ("phone", *m.span())
    elif plain is not text:
        yield from identifiers(plain)


def personal_data(text: str | None) -> list[dict]:
    """All identifiers of a text by kind, then start. Plain ones stay as they are; a disguised one is
    added where it touches no other of its kind."""
    if not text:
        return []
    found = {kind: [] for kind in KINDS}
    for kind, start, end in identifiers(text):
        found[kind].append((start, end, True))
    for kind, start, end in disguised(text):
        held = found[kind]
        at = bisect_left(held, (end,))
        if not at or held[at - 1][1] <= start:
            insort(held, (start, end, False))
    return [{"kind": kind, "start": start, "end": end, "plain": plain} for kind in KINDS for start, end, plain in found[kind]]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, found``, an array of ``kind, start, end, plain``; positions
    count code points, the end is exclusive.

    Null and empty texts hold none. Repeated rows are reported alike. Other columns are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]))

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = pa.array([personal_data(text.as_py()) for text in batch.column("text")], kind)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "found"])

    return map_arrow(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), scan,
                     "doc_id long, found array<struct<kind:string,start:bigint,end:bigint,plain:boolean>>")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every row of ``documents``: counts and digest of the plain identifiers, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    plain = F.filter("found", lambda x: x["plain"])
    kinds = F.transform(plain, lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed("found").alias("spans"))
