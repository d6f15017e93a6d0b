"""Documents whose sets of five-word shingles are alike: an exact Jaccard self-join.

Two sets link when their intersection is SIMILAR percent of their union or more. Such sets differ in few
shingles, at most a known number H for their sizes. A hash deals the universe of shingles to segments;
with more segments than differences, one segment must be equal on both sides (pigeonhole). So
a set's keys are its subsets by segment, and two sets are compared only if they share a key.

Small subsets are common by chance. Where that matters, a segment also has the subsets with one
shingle taken out as keys. It then stands one difference and counts twice, so that fewer and larger
segments do. For each band of set sizes, the cheapest such allocation is chosen. Subsets of fewer than
two shingles are keys only of sets that have too few others, which keeps the join exact.

Equal sets are one item throughout, however many documents have them. Words are what lies between
white space, A-Z in lower case; a text of fewer than five words is one shingle. Shared keys only pick
pairs; the shingles of both texts decide.

Odd input: null texts and texts without words have no shingles and link with nothing, not even
with each other; documents with equal ids have equal results only if their texts are alike. A null id
is compared like others but never is the smallest of its group, unless the group has no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkpi.llm.near_groups import BLOCKS, near_groups, pack, shared_keys, sketch
from ledgerkpi.llm.tables import free_name, read, stored
from ledgerkpi.llm.text_arrays import Texts, chunks, expand, hash_spans, mix

WORDS = 5
SIMILAR = 80  # percent
BAND_GROWTH = 1.75
RARE = 2  # shingles that make a subset rare enough for a key


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of all texts, text after text, and the number of each text's."""
    start, end = texts.words()
    words = hash_spans(texts.data, start, end)
    bounds = np.searchsorted(start, texts.bounds)
    size = np.diff(bounds)
    count = np.where(size >= WORDS, size - WORDS + 1, np.minimum(size, 1))
    at, owner = expand(bounds[:-1], count)
    length = np.minimum(size, WORDS)[owner]
    value = mix(length.astype(np.uint64))
    for i in range(WORDS):
        inside = length > i
        word = words[np.minimum(at + i, max(len(words) - 1, 0))]
        value = np.where(inside, mix(value + word), value)
    ends = np.concatenate(([0], np.cumsum(count)))
    for a, b in zip(ends, ends[1:]):
        value[a:b].sort()
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.bincount(owner[new], minlength=len(size))


@dataclass(frozen=True)
class Band:
    """Set sizes ``low`` to ``high``, cut into ``segments``, the first ``double`` of which count twice."""

    low: int
    high: int
    segments: int
    double: int


def differences(a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray | int:
    """Most shingles in which linked sets of these sizes can differ."""
    return (100 - SIMILAR) * (a + b) // (100 + SIMILAR)


@lru_cache(maxsize=None)
def band(number: int) -> Band:
    """The band of this number, with the allocation that needs the fewest keys."""
    low = band(number - 1).high + 1 if number else 1
    high = int(low * BAND_GROWTH)
    need = differences(high, high) + 1
    best = None
    for segments in range(max(1, need // 2), 2 * need + 2):
        mean = high / segments
        below = [exp(-mean), exp(-mean) * (1 + mean), exp(-mean) * (1 + mean + mean * mean / 2)]
        single, both = 1 - below[RARE - 1], 1 - below[RARE]
        for double in {0, min(segments, need // 4), min(segments, need // 2), segments}:
            units = segments * single + double * both
            spare = units - 2 * sqrt(segments * single * (1 - single) + double * both * (1 - both)) - need
            keys = segments * single + double * mean
            rank = (spare < 0, keys if spare >= 0 else -spare, segments)
            if best is None or rank < best[0]:
                best = (rank, Band(low, high, segments, double))
    return best[1]


def _bands(most: int) -> list[Band]:
    out = [band(0)]
    while out[-1].high < most:
        out.append(band(len(out)))
    return out


def segment_keys(value: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of shingle sets, and which set each belongs to.

    Any two sets that link, and are not equal, have a key in common, also if they come from different calls.
    """
    bands = _bands(int(count.max(initial=1)) * 100 // SIMILAR)  # up to the largest set that one of these can link with
    lows = np.array([b.low for b in bands])
    of = np.searchsorted(lows, count, "right") - 1
    some = np.flatnonzero(count)
    reach = count * 100 // SIMILAR
    up = some[(of[some] + 1 < len(bands)) & (reach[some] > np.array([b.high for b in bands])[of[some]])]
    sets, number = np.concatenate([some, up]), np.concatenate([of[some], of[up] + 1])
    if not len(sets):
        return np.empty(0, np.uint64), np.empty(0, int)
    segments, double, high = (np.array([getattr(b, f) for b in bands])[number] for f in ("segments", "double", "high"))

    begins = np.cumsum(count) - count
    at, row = expand(begins[sets], count[sets])
    part = mix(value[at])
    segment = ((part >> np.uint64(32)) % segments[row].astype(np.uint64)).astype(np.int64)
    base = np.cumsum(segments) - segments
    cell = base[row] + segment
    total = np.zeros(int(segments.sum()), np.uint64)
    np.add.at(total, cell, part)
    size = np.bincount(cell, minlength=len(total))

    where, of_row = expand(np.zeros(len(sets), int), segments)
    salt = mix((number[of_row].astype(np.uint64) << np.uint64(32)) + where.astype(np.uint64))
    twice = where < double[of_row]
    units = np.bincount(of_row, (size >= RARE).astype(int) + (twice & (size > RARE)), len(sets))
    need = differences(count[sets], np.minimum(reach[sets], high)) + 1
    short = (units < need)[of_row]

    keep = short | (size >= RARE)
    keys, owners = [mix(total + salt)[keep]], [sets[of_row[keep]]]
    out = twice[cell] & (short[cell] | (size[cell] > RARE))
    keys.append(mix(total[cell[out]] - part[out] + salt[cell[out]]))
    owners.append(sets[row[out]])
    return np.concatenate(keys), np.concatenate(owners)


def set_hash(value: np.ndarray, count: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each set; equal sets have equal ones."""
    out = np.zeros(len(count), np.uint64)
    np.add.at(out, np.repeat(np.arange(len(count)), count), mix(value ^ np.uint64(0x5851F42D4C957F2D)))
    return mix(out + count.astype(np.uint64)).view(np.int64)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, n_shingles and set_hash of each document."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            value, count = shingles(Texts.of(part.column("text"), lower=True))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"), pa.array(count, pa.int64()), pa.array(set_hash(value, count))],
                ["doc_id", "text_hash", "n_shingles", "item"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(add, f"doc_id {kind}, text_hash long, n_shingles long, item long")


def key_blocks(docs: DataFrame, parts: int) -> DataFrame:
    """The segment keys of all documents, packed."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            value, count = shingles(Texts.of(part.column("text"), lower=True))
            items = set_hash(value, count)
            only = np.zeros(len(count), bool)
            only[np.unique(items, return_index=True)[1]] = True
            value, count = value[np.repeat(only, count)], count[only]
            keys, owner = segment_keys(value, count)
            yield pack(keys, owner, items[only], parts)

    return docs.select("text").mapInArrow(add, BLOCKS)


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of items whose texts link."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(chunks(batches, "text_a"), "text_b"):
            sides = [shingles(Texts.of(part.column(c), lower=True)) for c in ("text_a", "text_b")]
            ends = [np.concatenate(([0], np.cumsum(count))) for _, count in sides]
            same = np.array([len(np.intersect1d(*(v[e[i]:e[i + 1]] for (v, _), e in zip(sides, ends)), assume_unique=True))
                             for i in range(part.num_rows)], int)
            union = sides[0][1] + sides[1][1] - same
            yield part.select(["a", "b"]).filter(pa.array((100 * same >= SIMILAR * union) & (same > 0)))

    one = texts.select(F.col("item").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("item").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def _sketched(texts: DataFrame) -> DataFrame:
    """Adds the number of shingles, ``size``, and their ``sketch`` to rows with item and text."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text", 1 << 20):
            value, count = shingles(Texts.of(part.column("text"), lower=True))
            yield pa.RecordBatch.from_arrays(
                [part.column("item"), part.column("text"), pa.array(count, pa.int64()), pa.array(sketch(value, count), pa.binary())],
                ["item", "text", "size", "sketch"])

    return texts.mapInArrow(add, "item long, text string, size long, sketch binary")


def near_copies(docs: DataFrame) -> DataFrame:
    """Each document's group of near copies: doc_id, text_hash, n_shingles, component_id, first_hash.

    ``component_id`` is the smallest doc_id that links lead to, the document itself included. ``first_hash`` is the
    text_hash of a document with that id in the group.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = stored(shingle_sets(docs), "shingle-sets")
    keys = stored(shared_keys(key_blocks(docs, parts), parts), "shared-keys")
    one_each = (sets.join(keys.select("item").distinct(), "item").groupBy("item")
                .agg(F.min(F.struct("doc_id", "text_hash")).alias("one")))
    there = F.col("doc_id").eqNullSafe(F.col("one.doc_id")) & (F.xxhash64("text") == F.col("one.text_hash"))
    texts = docs.select("doc_id", "text").join(one_each, there).select("item", "text").dropDuplicates(["item"])
    texts = stored(_sketched(texts), "near-texts")
    groups = near_groups(keys, lambda items: texts.select("item", "size", "sketch"), differences, lambda pairs: _linked(pairs, texts))
    groups = stored(groups, "groups")

    grouped = sets.filter("n_shingles > 0").join(groups, "item", "left").withColumn("group", F.coalesce("group", "item"))
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash"))
    least = grouped.groupBy("group").agg(least.alias("least")).select(
        "group", F.col("least.doc_id").alias("component_id"), F.col("least.text_hash").alias("first_hash"))
    columns = ["doc_id", "text_hash", "n_shingles", "component_id", "first_hash"]
    empty = sets.filter("n_shingles = 0").select("doc_id", "text_hash", "n_shingles", F.col("doc_id").alias("component_id"),
                                                 F.col("text_hash").alias("first_hash"))
    return grouped.join(least, "group").select(columns).union(empty)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of shingles and its group of near copies."""
    return near_copies(read(spark, root, "documents").select("doc_id", "text")).drop("text_hash", "first_hash")


def keep_one_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, that with the smallest doc_id; columns stay as they are.

    Rows without an id come after the others, and of rows with equal id and text any one stays. Texts without words all stay.
    """
    text_hash, same_id = free_name(docs, "text_hash"), free_name(docs, "same_id")
    rows = near_copies(docs).withColumn("first", F.col("component_id").eqNullSafe(F.col("doc_id")) & (F.col("first_hash") == F.col("text_hash")))
    rows = rows.groupBy("doc_id", "text_hash").agg(F.every("first").alias("first"), (F.max("n_shingles") * (F.count(F.lit(1)) - 1)).alias("again"))
    marked = stored(rows.filter("again > 0 or not first")
                    .select(F.col("doc_id").alias(same_id), F.col("text_hash").alias(text_hash), "first"), "copies")
    repeated = stored(marked.filter("first").drop("first"), "repeated-rows")
    same = F.col("doc_id").eqNullSafe(F.col(same_id)) & (F.xxhash64("text") == F.col(text_hash))
    once = docs.join(marked.drop("first"), same, "left_anti")
    if repeated.isEmpty():
        return once
    again = docs.join(repeated, same, "left_semi").withColumn(text_hash, F.xxhash64("text")).dropDuplicates(["doc_id", text_hash])
    return once.union(again.select(*docs.columns))
