"""Lines that recur across documents, word for word or nearly so, kept once.

Lines are compared by their sets of SHINGLE-byte pieces, A-Z in lower case and without outer white space. MinHash
signatures (one permutation in bins) are cut into bands; lines that agree in a band are compared by their
pieces, and link at a Jaccard similarity of SIMILAR percent or more. Two such lines share a band with a chance of
99.5 %. Connected lines are one group, of which the first line (by doc_id and line number) is kept.

Equal lines are one item throughout, so a line that a third of all documents have costs no more than
another. Only lines that share a band with another line are shuffled with their texts.

Odd input: blank lines and null texts are left alone; a line shorter than a piece is one piece, and a very long one
costs time in line with its length. Of repeated rows, one keeps its lines and each line of the others is reported. Tables
without rows give none, and columns other than doc_id and text are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkpi.llm.near_groups import BLOCKS, item_bits, may_hold, near_groups, pack, shared_keys, sketch
from ledgerkpi.llm.tables import read, stored, stored_by
from ledgerkpi.llm.text_arrays import IS_SPACE, Texts, chunks, distinct, expand, hash_spans, mix

SHINGLE = 5  # bytes, 8 at most; short enough that one changed letter or word leaves most of a short line's pieces
SIMILAR = 80
# With fewer rows, unlike lines share bands by chance, and the number of such pairs grows with the square of the lines.
BANDS, ROWS = 23, 7
# For each bin, those whose value it takes if it is empty, in turn.
OTHER_BINS = (mix(np.arange(8 * BANDS * ROWS, dtype=np.uint64)) % np.uint64(BANDS * ROWS)).astype(np.int64).reshape(8, -1)
BLOCK_PIECES = 1 << 15  # pieces hashed together, few enough for a processor's cache
HASH_BITS = 44  # of a piece, where sets are compared; the other bits number the lines of a batch


def differences(a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray | int:
    """Most pieces in which linked lines of these sizes can differ."""
    return (100 - SIMILAR) * (a + b) // (100 + SIMILAR)


def lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, line number, start and end of every line with a word, without outer white space."""
    data, size = texts.data, len(texts.data) - 8
    begin = np.union1d(texts.bounds[:-1], np.flatnonzero(data[:size] == 10) + 1)
    stop = np.append(begin[1:], size)
    text = np.searchsorted(texts.bounds, begin, "right") - 1
    number = np.arange(len(begin)) - np.searchsorted(begin, texts.bounds[text])
    end = stop - ((stop > begin) & (data[stop - 1] == 10))
    start, some = begin.copy(), end > begin
    # Only lines that start or end with white space are searched for their first and last word.
    outer = np.flatnonzero(some)
    outer = outer[IS_SPACE[data[begin[outer]]] | IS_SPACE[data[end[outer] - 1]]]
    at, _ = expand(begin[outer], end[outer] - begin[outer])
    filled = at[~IS_SPACE[data[at]]]
    first, last = np.searchsorted(filled, begin[outer]), np.searchsorted(filled, end[outer])
    some[outer] = last > first
    first, last, outer = first[last > first], last[last > first], outer[last > first]
    start[outer], end[outer] = filled[first], filled[last - 1] + 1
    return text[some], number[some], start[some], end[some]


def line_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each line: its eight-byte blocks are hashed with their places, then added up."""
    if not len(start):
        return np.empty(0, np.int64)
    size = end - start
    count = (size + 7) // 8
    ends = np.cumsum(count)
    place = np.arange(ends[-1]) - np.repeat(ends - count, count)
    block = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))[np.repeat(start, count) + 8 * place]
    unused = (8 * (8 * count - size)).astype(np.uint64)
    block[ends - 1] = block[ends - 1] << unused  # what follows the line drops out
    value = mix(block + (place + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return mix(np.add.reduceat(value, ends - count) + size.astype(np.uint64)).view(np.int64)


def pieces(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all SHINGLE-byte pieces of the lines, and which line each is of."""
    count = np.maximum(end - start - SHINGLE + 1, 1)
    at, owner = expand(start, count)
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    value = eights[at] & np.uint64((1 << 8 * SHINGLE) - 1)
    short = np.flatnonzero(end - start < SHINGLE)
    value[(np.cumsum(count) - count)[short]] = hash_spans(data, start[short], end[short])
    return mix(value), owner


def band_keys(value: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """The keys of ``size`` lines, a row of BANDS for each: lines with an equal band share a key."""
    bins = BANDS * ROWS
    least = np.full(size * bins, 2**64 - 1, np.uint64)
    cell = owner * bins + ((value >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    np.minimum.at(least, cell, value)
    empty = least == np.uint64(2**64 - 1)
    at = np.flatnonzero(empty)
    column = at % bins
    first, filled = at - column, least.copy()
    for other in OTHER_BINS:  # an empty bin takes the value of another, the same one in every line
        source = first + other[column]
        filled[at] = least[source]
        still = np.flatnonzero(empty[source])
        at, column, first = at[still], column[still], first[still]
    if len(at):  # lines of few pieces: the next bin with a value
        line, of = np.unique(first, return_inverse=True)
        cell = line[:, None] + np.arange(bins)
        ahead = np.minimum.accumulate(np.where(empty[cell], len(least), cell)[:, ::-1], axis=1)[:, ::-1]
        source = ahead[of, OTHER_BINS[0][column]]
        filled[at] = least[np.where(source < len(least), source, ahead[of, 0])]
    filled = filled.reshape(size, ROWS, BANDS)
    out = np.tile(mix(np.arange(1, BANDS + 1, dtype=np.uint64)), (size, 1))
    for r, factor in enumerate(mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)):
        out += filled[:, r] * factor
    return mix(out)


def in_blocks(start: np.ndarray, end: np.ndarray, work: Callable[[int, int], np.ndarray]) -> np.ndarray:
    """What ``work`` gives for all lines, a few of them (from a to b) at a time."""
    block = np.cumsum(end - start) // BLOCK_PIECES
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(start)]
    return np.concatenate([work(a, b) for a, b in zip(cuts, cuts[1:])])


def line_bands(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The band keys of all lines."""
    return in_blocks(start, end, lambda a, b: band_keys(*pieces(data, start[a:b], end[a:b]), b - a))


def line_table(docs: DataFrame) -> DataFrame:
    """Every line with a word: doc_id, line_no, the ``row`` it is from and the hash of its text, ``item``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            texts = Texts.of(part.column("text"), lower=True)
            text, number, start, end = lines(texts)
            item, text = line_hashes(texts.data, start, end), pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(text), pa.array(number, pa.int64()), part.column("row").take(text), pa.array(item)],
                ["doc_id", "line_no", "row", "item"])

    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    return rows.mapInArrow(add, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, line_no long, row long, item long")


def _distinct_lines(part: pa.RecordBatch) -> tuple[Texts, np.ndarray, np.ndarray, np.ndarray]:
    texts = Texts.of(part.column("text"), lower=True)
    _, _, start, end = lines(texts)
    item, first = np.unique(line_hashes(texts.data, start, end), return_index=True)
    return texts, item, start[first], end[first]


def _key_blocks(docs: DataFrame, parts: int) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            texts, item, start, end = _distinct_lines(part)
            keys = line_bands(texts.data, start, end)
            yield pack(keys.ravel(), np.repeat(np.arange(len(item)), BANDS), item, parts)

    return docs.select("text").mapInArrow(add, BLOCKS)


def _line_texts(docs: DataFrame, items: DataFrame) -> DataFrame:
    """item, text and number of different pieces of the lines whose item is among ``items``, and of a few others."""
    wanted = docs.sparkSession.sparkContext.broadcast(item_bits(items))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            texts, item, start, end = _distinct_lines(part)
            kept = may_hold(wanted.value, item)
            item, start, end, data = item[kept], start[kept], end[kept], texts.data.tobytes()
            size = in_blocks(start, end, lambda a, b: _per_line(distinct(_numbered(*pieces(texts.data, start[a:b], end[a:b]))), b - a))
            line = pa.array([data[a:b] for a, b in zip(start, end)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(item), line, pa.array(size, pa.int64())], ["item", "line", "size"])

    return docs.select("text").mapInArrow(add, "item long, line binary, size long")


def _numbered(value: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Each piece as one number: its line's, then HASH_BITS of its hash."""
    return (owner.astype(np.uint64) << np.uint64(HASH_BITS)) | (value >> np.uint64(64 - HASH_BITS))


def _sets(column: pa.Array) -> np.ndarray:
    """The distinct pieces of each line in ascending order: the line's number, then HASH_BITS of the hash."""
    rows = column.to_pylist()
    data = np.frombuffer(b"".join(rows) + bytes(8), np.uint8)
    size = np.array([len(r) for r in rows], np.int64)
    ends = np.cumsum(size)
    return distinct(_numbered(*pieces(data, ends - size, ends)))


def _per_line(keys: np.ndarray, lines: int) -> np.ndarray:
    return np.bincount((keys >> np.uint64(HASH_BITS)).astype(np.int64), minlength=lines)


def _sketched(texts: DataFrame) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "line", 1 << 17):
            keys = _sets(part.column("line"))
            value, count = mix(keys << np.uint64(64 - HASH_BITS)), _per_line(keys, part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("item"), pa.array(count, pa.int64()), pa.array(sketch(value, count), pa.binary())], ["item", "size", "sketch"])

    return texts.mapInArrow(add, "item long, size long, sketch binary")


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "line_a", 1 << 17):
            sides = [_sets(part.column(c)) for c in ("line_a", "line_b")]
            both = np.sort(np.concatenate(sides))
            same = _per_line(both[1:][both[1:] == both[:-1]], part.num_rows)
            union = _per_line(both, part.num_rows) - same
            yield part.select(["a", "b"]).filter(pa.array(100 * same >= SIMILAR * union))

    # Most pairs differ too much in size already; only the others get the text of both lines.
    sizes = texts.select(F.col("item").alias("a"), F.col("size").alias("size_a"))
    other = texts.select(F.col("item").alias("b"), F.col("line").alias("line_b"), F.col("size").alias("size_b"))
    close = pairs.join(sizes, "a").join(other, "b").filter(100 * F.least("size_a", "size_b") >= SIMILAR * F.greatest("size_a", "size_b"))
    one = texts.select(F.col("item").alias("a"), F.col("line").alias("line_a"))
    return close.select("a", "b", "line_b").join(one, "a").select("a", "b", "line_a", "line_b").mapInArrow(check, "a long, b long")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every line to drop, with the line that is kept for it: doc_id, line_no, kept_doc_id, kept_line_no.

    Line numbers count from 0, blank lines included.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    table = stored(line_table(docs), "lines")
    keys = stored(shared_keys(_key_blocks(docs, parts), parts), "shared-keys")
    near = keys.select("item").distinct()
    texts = stored_by(_line_texts(docs, near).join(near, "item").dropDuplicates(["item"]), "item", "near-lines")
    groups = stored(near_groups(keys, lambda items: _sketched(texts.select("item", "line").join(items, "item")), differences, lambda p: _linked(p, texts)), "groups")

    place = F.struct("doc_id", "line_no", "row")
    once = table.groupBy("item").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    once = once.join(groups, "item", "left").withColumn("group", F.coalesce("group", "item"))
    kept = once.groupBy("group").agg(F.min("first").alias("kept"), F.sum("n").alias("lines")).filter("lines > 1")
    kept = stored(once.join(kept, "group").select("item", "kept"), "kept-lines")
    return (table.join(kept, "item").filter(~place.eqNullSafe(F.col("kept")))
            .select("doc_id", "line_no", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no")))


def document_line_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the documents that repeats another."""
    return repeated_lines(read(spark, root, "documents"))
