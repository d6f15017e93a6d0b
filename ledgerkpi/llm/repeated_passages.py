"""Passages that earlier documents hold already, word for word, taken out of the later ones.

A window is WINDOW neighbouring words of one document. Each word covered by a window that also starts in a
document with a smaller id is removed, so the first document keeps a shared passage and the others lose it.

Most windows occur once, and a count-min sketch tells so cheaply. Every task counts its windows in DEPTH
rows of CELLS counters and passes on the counters it touched, one byte for most. Merged, the smallest of a
window's counters is never below its true count. Only windows that may repeat are then grouped, by
their 64-bit hashes, so no repeated window is lost. Counters stop at two, so the merged
sketch is DEPTH * CELLS bits at any input size. On inputs with many more windows than counters more single ones
pass to the grouping, which costs time but doesn't change the result.

Windows go to the part that the smallest hash of three neighbouring words in them picks. Neighbouring windows
mostly share it and travel as one run. Windows that a batch of texts has several times are settled there, so
a passage of a third of all documents sends one row for each batch.

Odd input: null texts and texts without words have no windows; texts of fewer than WINDOW words stay whole,
however often they occur. Documents with equal ids take nothing from each other. A null id comes after all others. Tables
without rows give none, and columns other than doc_id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkpi.llm.tables import read
from ledgerkpi.llm.text_arrays import Texts, chunks, expand, hash_spans, mix

WINDOW = 13
DEPTH, CELLS = 2, 1 << 28
SLICE = 1 << 22  # counters merged together
HELD = 1 << 22  # windows that a task counts before it passes their counters on
LAST_ID = 2**63 - 1
STEP = np.uint64(0x9E3779B97F4A7C15)


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(STEP), n, 1 << 64))


def windows(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and first word's number of every window, and the smallest hash of three words in it."""
    start, end = texts.words()
    words = hash_spans(texts.data, start, end)
    bounds = np.searchsorted(start, texts.bounds)
    size = np.diff(bounds)
    count = np.maximum(size - WINDOW + 1, 0)
    if not count.sum():
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    two = words[:-1] * STEP + words[1:]
    four = two[:-2] * _power(2) + two[2:]
    eight = four[:-4] * _power(4) + four[4:]
    whole = (eight[:-5] * _power(4) + four[8:-1]) * STEP + words[12:]
    three = mix(two[:-1] * STEP + words[2:])
    low = np.minimum(three[:-1], three[1:])
    low = np.minimum(low[:-2], low[2:])
    low = np.minimum(low[:-4], low[4:])  # of eight neighbours
    low = np.minimum(low[:-3], low[3:])  # of all eleven in a window
    at, text = expand(bounds[:-1], count)
    return mix(whole[at]), text, at - bounds[text], low[at]


def cells(value: np.ndarray, row: int) -> np.ndarray:
    """The counter of each window in a row of the sketch."""
    return (mix(value + np.uint64(row + 1)) % np.uint64(CELLS)).astype(np.int64)


def coded(ascending: np.ndarray) -> bytes:
    """Ascending numbers as the steps between them, a byte each; 255 only moves on."""
    gap = np.diff(ascending, prepend=0)
    skips = gap // 255
    out = np.full(int(skips.sum()) + len(gap), 255, np.uint8)
    out[np.cumsum(skips + 1) - 1] = gap % 255
    return out.tobytes()


def decoded(code: bytes) -> np.ndarray:
    steps = np.frombuffer(code, np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps != 255]


def _touched(docs: DataFrame) -> DataFrame:
    """The counters that the windows of each task touch, by slice of the sketch."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def out() -> Iterator[pa.RecordBatch]:
            value = np.concatenate(held)
            for row in range(DEPTH):
                at = np.sort(cells(value, row))
                cuts = np.searchsorted(at, np.arange(0, CELLS + 1, SLICE))
                codes = [(row * (CELLS // SLICE) + i, coded(at[a:b] - i * SLICE)) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                number, code = zip(*codes)
                yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), pa.array(code, pa.binary())], ["slice", "code"])

        for part in chunks(batches, "text"):
            value = windows(Texts.of(part.column("text")))[0]
            if len(value):
                held.append(value)
            if sum(map(len, held)) >= HELD:
                yield from out()
                held.clear()
        if held:
            yield from out()

    return docs.select("text").mapInArrow(add, "slice int, code binary")


def _merged(touched: DataFrame) -> DataFrame:
    """For each slice of the sketch, a bit for every counter of two or more."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([now], pa.int32()), pa.array([np.packbits(twice, bitorder="little").tobytes()], pa.binary())], ["slice", "bits"])

        for batch in batches:
            for number, code in zip(batch.column("slice").to_pylist(), batch.column("code")):
                if number != now:
                    if now is not None:
                        yield out()
                    now, once, twice = number, np.zeros(SLICE, bool), np.zeros(SLICE, bool)
                at = decoded(code.as_py())
                again = np.append(False, at[1:] == at[:-1])
                twice[at[again]] = True
                at = at[~again]
                twice[at[once[at]]] = True
                once[at] = True
        if now is not None:
            yield out()

    parts = int(touched.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return touched.repartition(parts, "slice").sortWithinPartitions("slice").mapInArrow(merge, "slice int, bits binary")


def repeat_sketch(docs: DataFrame) -> np.ndarray:
    """The merged sketch of all windows: DEPTH rows with a bit for each counter of two or more."""
    bits = np.zeros((DEPTH * (CELLS // SLICE), SLICE // 8), np.uint8)
    for row in _merged(_touched(docs)).toLocalIterator():
        bits[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(DEPTH, -1)


def may_repeat(bits: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Marks the windows whose counters all reached two."""
    left = np.arange(len(value))
    for row, counters in enumerate(bits):
        at = cells(value[left], row)
        left = left[(counters[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1]
    out = np.zeros(len(value), bool)
    out[left] = True
    return out


def _later(value: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Marks the windows that a document with a smaller id has as well."""
    order = np.lexsort((doc, value))
    value, ordered = value[order], doc[order]
    first = np.append(True, value[1:] != value[:-1])[:len(value)]
    out = np.zeros(len(value), bool)
    out[order] = ordered > ordered[np.flatnonzero(first)][np.cumsum(first) - 1] if len(value) else False
    return out


def _runs(*same: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Where runs of neighbouring windows begin that agree in ``same``, with the end."""
    if not len(place):
        return np.zeros(1, np.int64)
    new = np.diff(place) != 1
    for values in same:
        new |= values[1:] != values[:-1]
    return np.concatenate(([0], np.flatnonzero(new) + 1, [len(place)]))


_BLOCKS = "part int, docs binary, texts binary, starts binary, counts binary, windows binary"


def _block(part: int, *arrays: np.ndarray) -> tuple:
    return (part, *(np.ascontiguousarray(a).tobytes() for a in arrays))


def _asked(docs: DataFrame, bits: np.ndarray, parts: int) -> DataFrame:
    """Runs of windows that may repeat, in blocks for each part. Blocks without windows hold runs known to repeat."""
    sketch = docs.sparkSession.sparkContext.broadcast(bits)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            value, text, place, low = windows(Texts.of(batch.column("text")))
            some = may_repeat(sketch.value, value)
            value, text, place, low = value[some], text[some], place[some], low[some]
            ids, hashes = (batch.column(c).to_numpy() for c in ("doc", "text_hash"))
            later = _later(value, ids[text])
            rows = []
            known, at = text[later], place[later]
            cuts = _runs(known, place=at)
            if len(at):
                first = cuts[:-1]
                rows.append(_block(int(low[0] % np.uint64(parts)), ids[known[first]], hashes[known[first]], at[first], np.diff(cuts), at[:0]))

            value, text, place, low = value[~later], text[~later], place[~later], low[~later]
            cuts = _runs(text, low, place=place)
            first, size = cuts[:-1], np.diff(cuts)
            part = (mix(low[first]) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            first, size, part = first[order], size[order], part[order]
            keys = value[expand(first, size)[0]]
            ends = np.concatenate(([0], np.cumsum(size)))
            groups = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [len(part)])) if len(part) else []
            for a, b in zip(groups, groups[1:]):
                of = text[first[a:b]]
                rows.append(_block(int(part[a]), ids[of], hashes[of], place[first[a:b]], size[a:b], keys[ends[a]:ends[b]]))
            columns = list(zip(*rows)) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                ["part", "docs", "texts", "starts", "counts", "windows"])

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(add, _BLOCKS)


def _ranges(doc: np.ndarray, text: np.ndarray, first: np.ndarray, last: np.ndarray) -> Iterator[pa.RecordBatch]:
    for a in range(0, len(doc), 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(x[a:a + 100_000]) for x in (doc, text, first, last)], ["doc", "text_hash", "first", "last"])


def _settle(held: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    doc, text, start, count, value = (np.concatenate(x) for x in zip(*held))
    place, run = expand(start, count)
    later = _later(value, doc[run])
    place, run = place[later], run[later]
    cuts = _runs(run, place=place)
    first = cuts[:-1]
    if len(run):
        yield from _ranges(doc[run[first]], text[run[first]], place[first], place[cuts[1:] - 1] + WINDOW)


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Ranges of words to remove: doc (the id), text_hash, first and last (exclusive). They may overlap."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        now = None
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(6))):
                if row[0].as_py() != now and held:
                    yield from _settle(held)
                    held = []
                now = row[0].as_py()
                doc, text, start, count = (np.frombuffer(c.as_py(), np.int64) for c in row[1:5])
                value = np.frombuffer(row[5].as_py(), np.uint64)
                if len(value):
                    held.append([doc, text, start, count, value])
                else:
                    yield from _ranges(doc, text, start, start + count + WINDOW - 1)
        if held:
            yield from _settle(held)

    asked = _asked(docs, repeat_sketch(docs), parts)
    return (asked.repartition(parts, "part").sortWithinPartitions("part")
            .mapInArrow(group, "doc long, text_hash long, first long, last long"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """The words that each document keeps: doc_id, n_words, n_removed, kept_text (words joined by one blank)."""
    gone = (repeated_ranges(docs).groupBy("doc", "text_hash")
            .agg(F.collect_set(F.struct("first", "last")).alias("gone")))
    rows = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc"),
                       F.xxhash64("text").alias("text_hash"))
    rows = rows.join(gone, ["doc", "text_hash"], "left").select("doc_id", "text", "gone")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            out = []
            for text, gone in zip(part.column("text"), part.column("gone")):
                words = (text.as_py() or "").encode().split()
                left = np.ones(len(words), bool)
                for span in gone.as_py() or ():
                    left[span["first"]:span["last"]] = False
                out.append((len(words), int(len(words) - left.sum()), b" ".join(compress(words, left)).decode()))
            n_words, n_removed, kept = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(keep, f"doc_id {kind}, n_words long, n_removed long, kept_text string")


def document_remainders(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is left, with a digest of the words kept."""
    kept = without_repeats(read(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
