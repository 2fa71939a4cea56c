"""Near-duplicate documents by MinHash bands and odd sketches.

Every distinct set of word n-grams gets a MinHash signature. Sets that agree on a whole band of it are candidates.
The signature is also folded into an odd sketch: each of its values flips one bit, so the bits in which two sketches
differ tell how many values differ. This sorts out most candidates without their sets; the others are confirmed on them.

Candidates are settled in two steps, so that a large family of copies never has all its pairs compared:

1. Every set is compared with the closest of the smallest members of its bands. This joins families at once.
2. In bands that still hold several families, members of different families are compared, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.llm.ngram_join import lists, ngram_sets
from playerpulse.llm.shared import connected_components, map_arrow
from playerpulse.llm.words import chunks, mix
from playerpulse.session import cut

#: MinHash values, and how many of them make a band. Sets of similarity 0.8 miss each other in all 48 bands once in 10^8.
HASHES, ROWS = 240, 5
#: Bits of an odd sketch.
BITS = 1024
#: Members of one band that meet in one group.
BLOCK = 512
FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def most_differing(similarity: float) -> int:
    """Bits in which the sketches of two sets of at least this similarity differ, save once in 10^9 pairs."""
    values = HASHES * (1 - similarity) + 6.5 * (HASHES * similarity * (1 - similarity)) ** 0.5
    return int(BITS / 2 * (1 - (1 - 2 / BITS) ** (2 * values))) + 10


def signatures(row: np.ndarray, gram: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Band hashes and odd sketch of every set; rows without n-grams have zeros."""
    size = np.bincount(row, minlength=rows)
    filled = np.flatnonzero(size)
    bands, sketch = np.zeros((rows, HASHES // ROWS), dtype=np.uint64), np.zeros((rows, BITS // 64), dtype=np.uint64)
    if len(filled):
        starts, gram = (np.cumsum(size) - size)[filled], mix(gram.view(np.uint64))
        for k, factor in enumerate(FACTORS):
            least = np.minimum.reduceat(gram * factor, starts)
            bands[filled, k // ROWS] = mix(bands[filled, k // ROWS] + least + np.uint64(k))
            bit = mix(least + np.uint64(k)) % np.uint64(BITS)
            sketch[filled, (bit >> np.uint64(6)).astype(int)] ^= np.uint64(1) << (bit & np.uint64(63))
    return bands, sketch


def set_marks(row: np.ndarray, gram: np.ndarray, rows: int) -> list[pa.Array]:
    """Two numbers that tell a set from all others."""
    size, out = np.bincount(row, minlength=rows), []
    filled = np.flatnonzero(size)
    for odd in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
        total = np.zeros(rows, dtype=np.uint64)
        if len(filled):
            total[filled] = np.add.reduceat(mix(gram.view(np.uint64) ^ np.uint64(odd)), (np.cumsum(size) - size)[filled])
        out.append(pa.array(total.view(np.int64)))
    return out


def sketched_sets(docs: DataFrame, n: int) -> DataFrame:
    """``id, n, mark1, mark2, bands, sketch`` of every document."""
    fields = "id long, n long, mark1 long, mark2 long, bands array<long>, sketch array<long>"

    def sketch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in chunks(batch, most=1 << 20):
            row, gram = ngram_sets(part, n)
            found = [lists(x.view(np.int64).ravel(), np.arange(1, part.num_rows + 1) * x.shape[1]) for x in signatures(row, gram, part.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.bincount(row, minlength=part.num_rows)), *set_marks(row, gram, part.num_rows), *found],
                ["id", "n", "mark1", "mark2", "bands", "sketch"])

    return map_arrow(docs, sketch, fields)


def full_sets(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """``vertex, grams`` for the documents named in ``wanted (vertex)``."""

    def read(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in chunks(batch, most=1 << 20):
            row, gram = ngram_sets(part, n)
            yield pa.RecordBatch.from_arrays([part.column("id"), lists(gram, np.cumsum(np.bincount(row, minlength=part.num_rows)))], ["vertex", "grams"])

    return map_arrow(docs.join(wanted.select(F.col("vertex").alias("id")), "id", "left_semi"), read, "vertex long, grams array<long>")


def differing(one: str, other: str) -> Column:
    """Bits in which two sketches differ."""
    return F.aggregate(F.zip_with(one, other, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str = "group") -> Iterator[pa.Table]:
    """The rows of ``batches``, sorted by ``key``, in tables that never end within a group."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.argmax(keys == keys[-1]))
        if held and (last or held[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(column), -1)


def close_pairs(table: pa.Table, share: Fraction) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of one group but different families whose sizes and sketches allow a link."""
    group, family, size = (table.column(c).to_numpy() for c in ("group", "family", "n"))
    sketch, most = matrix(table.column("sketch")), most_differing(float(share))
    at = np.arange(len(group))
    for step in range(1, len(group)):
        at = at[at < len(group) - step]
        at = at[group[at] == group[at + step]]
        if not len(at):
            break
        one = at[family[at] != family[at + step]]
        one = one[np.minimum(size[one], size[one + step]) * share.denominator >= np.maximum(size[one], size[one + step]) * share.numerator]
        one = one[np.bitwise_count(sketch[one] ^ sketch[one + step]).sum(axis=1) <= most]
        if len(one):
            yield one, one + step


def open_groups(members: DataFrame) -> DataFrame:
    """Groups ``(group, vertex, family)`` in which every two members of different families of one band meet, from
    ``members (band, vertex, family)``.

    The largest family of a band is not compared with itself, so its members are dealt out only once for each block of others."""
    counts = members.groupBy("band", "family").agg(F.count("*").alias("size"))
    bands = counts.groupBy("band").agg(F.max(F.struct("size", "family")).alias("main"), F.sum("size").alias("members")).where("members > main.size")
    blocks = [F.ceil(F.col(c) / BLOCK).cast("int") for c in ("main.size", "rest")]
    bands = bands.withColumn("rest", F.col("members") - F.col("main.size")).select("band", F.col("main.family").alias("main"), blocks[0].alias("a"), blocks[1].alias("b"))
    placed = members.join(bands, "band").withColumn("block", F.expr("if(family = main, -1 - pmod(xxhash64(vertex), a), pmod(xxhash64(vertex), b))"))
    met = placed.withColumn("other", F.explode(F.expr("sequence(if(family = main, 0, -a), b - 1)")))
    return met.select(F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")).alias("group"), "vertex", "family")


def possible_links(groups: DataFrame, share: Fraction) -> DataFrame:
    """The members of ``groups`` with a partner of another family that their sketches cannot rule out. Groups are
    renamed after these members, so that equal groups of several bands become one."""

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            found = np.zeros(table.num_rows, dtype=bool)
            for one, other in close_pairs(table, share):
                found[one] = found[other] = True
            if found.any():
                group, vertex = table.column("group").to_numpy()[found], table.column("vertex").to_numpy()[found]
                _, place = np.unique(group, return_inverse=True)
                name = np.zeros(place.max() + 1, dtype=np.uint64)
                np.add.at(name, place, mix(vertex.view(np.uint64) + np.uint64(1)))
                yield pa.RecordBatch.from_arrays([pa.array(name[place].view(np.int64)), pa.array(vertex)], ["group", "vertex"])

    return groups.repartition(F.xxhash64("group")).sortWithinPartitions("group").mapInArrow(sift, "group long, vertex long").distinct()


def confirmed_links(groups: DataFrame, share: Fraction) -> DataFrame:
    """``(a, b)``: families joined by a link between full sets, from ``groups (group, vertex, family, n, sketch, grams)``."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            family, parent = table.column("family").to_pylist(), {}
            grams = table.column("grams").combine_chunks()
            ends = np.cumsum(np.diff(grams.offsets.to_numpy(), prepend=grams.offsets[0].as_py()))
            known, codes = np.unique(grams.flatten().to_numpy(), return_inverse=True)
            sets, held = np.split(codes, ends[1:-1]), np.zeros(len(known), dtype=bool)

            def root(x: int) -> int:
                while x in parent:
                    x = parent[x]
                return x

            for pairs in close_pairs(table, share):
                for i, j in zip(*(p.tolist() for p in pairs)):
                    a, b = sorted((root(family[i]), root(family[j])))
                    if a != b:
                        held[sets[i]] = True
                        common = np.count_nonzero(held[sets[j]])
                        held[sets[i]] = False
                        if common * (share.numerator + share.denominator) >= share.numerator * (len(sets[i]) + len(sets[j])):
                            parent[b] = a
            if parent:
                yield pa.RecordBatch.from_pydict({"a": pa.array(parent.keys(), pa.int64()), "b": pa.array(parent.values(), pa.int64())})

    return groups.repartition(F.xxhash64("group")).sortWithinPartitions("group").mapInArrow(confirm, "a long, b long")


def with_family(frame: DataFrame, families: DataFrame, column: str = "vertex") -> DataFrame:
    named = families.select(F.col("node").alias(column), F.col("component").alias("family"))
    return frame.join(named, column, "left").withColumn("family", F.coalesce("family", column))


def near_duplicates(docs: DataFrame, n: int = 5, similarity: str = "0.8", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id, n_shingles, component_id, kept``.

    ``n_shingles`` is the size of the document's set of ``n``-word sequences (the whole text when it is shorter), ``component_id`` the
    smallest id reachable by links of at least ``similarity`` (a decimal, compared exactly) and ``kept`` marks the document that
    stays for its class.

    Null and empty texts have no n-grams and link with nothing. Equal texts always link. Rows that repeat an id
    are classed by their own texts; only texts with the same smallest id join each other's class once one of them links
    with another text. A row without an id is kept, with a null component. Other columns are ignored."""
    share = Fraction(similarity)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = cut(sketched_sets(docs, n))
    vertices = cut(sets.where("id is not null and n > 0").groupBy("n", "mark1", "mark2").agg(
        F.min("id").alias("vertex"), F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch")))
    banded = vertices.select("vertex", F.posexplode("bands").alias("k", "band")).select("vertex", F.xxhash64("k", "band").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("vertex").alias("hub"), F.count("*").alias("members")).where("members > 1").drop("members")
    members = cut(banded.join(hubs, "band"))
    sketches = vertices.select("vertex", "n", "sketch")
    grams = cut(full_sets(docs, members.select("vertex").distinct(), n))

    def of(prefix: str, frame: DataFrame) -> DataFrame:
        return frame.select(*(F.col(c).alias(f"{prefix}_{c}") for c in frame.columns))

    stars = members.where("vertex <> hub").select("vertex", "hub").distinct().join(sketches, "vertex").join(of("hub", sketches), F.col("hub") == F.col("hub_vertex"))
    stars = stars.withColumn("bits", differing("sketch", "hub_sketch")).where(F.col("bits") <= most_differing(float(share)))
    stars = stars.groupBy("vertex").agg(F.min_by("hub", F.struct("bits", "hub")).alias("hub"))
    common = F.size(F.array_intersect("grams", "hub_grams")) * (share.numerator + share.denominator)
    links = stars.join(grams, "vertex").join(of("hub", grams), F.col("hub") == F.col("hub_vertex")).where(
        common >= (F.size("grams") + F.size("hub_grams")) * share.numerator)
    families = cut(connected_components(links.select(F.col("vertex").alias("a"), F.col("hub").alias("b"))))
    groups = open_groups(with_family(members.select("band", "vertex"), families)).join(sketches, "vertex")
    left = with_family(possible_links(groups, share), families).join(sketches, "vertex").join(grams, "vertex")
    joined = connected_components(confirmed_links(left, share)).select(F.col("node").alias("family"), "component")
    placed = with_family(vertices.select("n", "mark1", "mark2", "vertex"), families).join(joined, "family", "left")
    placed = placed.select("n", "mark1", "mark2", F.coalesce("component", "family").alias("component_id"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return sets.select("id", "n", "mark1", "mark2").join(placed, ["n", "mark1", "mark2"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of ``documents``: links join texts that share four fifths of their word pairs."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), n=2, similarity="0.8")
