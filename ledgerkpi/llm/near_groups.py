"""Groups of near copies from shared keys: candidate pairs, exact checks, connected components.

Items (texts, lines) that may be near copies share one of their keys. Comparing all items of a key
would take the square of its size, so the comparison goes in two steps. First every item is compared
with the smallest and with the next smaller item of each of its keys, and links found this way are joined
into components. Then,
among the items of a key, those of different components are compared by bit fields that never
overstate a difference, and only pairs that pass are checked. No link between components is lost.

Keys travel in packed blocks, one for each part of the key range and batch of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkpi.llm.tables import stored

SKETCH_BITS = 2048
BLOCK = 8192
FILTER_BITS = 1 << 27
BITMAP_BITS = 1 << 15  # of one of Spark's bitmaps
BLOCKS = "part int, items binary, keys binary"


def pack(keys: np.ndarray, owner: np.ndarray, items: np.ndarray, parts: int) -> pa.RecordBatch:
    """Rows of BLOCKS for keys of ``items[owner]``: in each part, its keys and the item of each.

    One half of a key's bits chooses the part, the other half tells the keys of a part from each other. Two keys that
    agree in both by chance only lead to a comparison in vain.
    """
    part = (keys & np.uint64(2**32 - 1)) % np.uint64(parts)
    order = np.argsort(part.astype(np.min_scalar_type(parts)), kind="stable")
    ends = np.cumsum(np.bincount(part.astype(np.int64), minlength=parts))
    keys, items = (keys[order] >> np.uint64(32)).astype(np.uint32), items[owner[order]]
    rows = [(p, items[a:b].tobytes(), keys[a:b].tobytes()) for p, (a, b) in enumerate(zip([0, *ends], ends)) if b > a]
    columns = list(zip(*rows)) if rows else [()] * 3
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], ["part", "items", "keys"])


def shared_keys(blocks: DataFrame, parts: int) -> DataFrame:
    """Every key that several items have, with each of them, the smallest and the next smaller.

    Returns key, item, first, before.
    """
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        now = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != now and held:
                    yield from _several(now, held)
                    held = []
                now = row["part"]
                held.append((np.frombuffer(row["keys"], np.uint32), np.frombuffer(row["items"], np.int64)))
        if held:
            yield from _several(now, held)

    dealt = blocks.repartition(parts, "part").sortWithinPartitions("part")
    return dealt.mapInArrow(match, "key long, item long, first long, before long")


def _several(part: int, held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    key, item = (np.concatenate(x) for x in zip(*held))
    order = np.argsort(key)
    key = key[order]
    equal = key[1:] == key[:-1]
    several = np.append(equal, False) | np.append(False, equal)
    key, item = key[several], item[order][several]
    order = np.lexsort((item, key))
    key, item = key[order], item[order]
    new = np.append(True, (key[1:] != key[:-1]) | (item[1:] != item[:-1]))[:len(key)]
    key, item = key[new], item[new]
    start = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    size = np.diff(np.append(start, len(key)))
    first = np.repeat(item[start], size)
    before = np.where(item == first, item, np.append(item[:1], item[:-1]))
    keep = np.repeat(size > 1, size)
    key = key.astype(np.int64) | part << 32
    for a in range(0, int(keep.sum()), 100_000):
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[keep][a:a + 100_000]) for x in (key, item, first, before)],
            ["key", "item", "first", "before"])


def item_bits(items: DataFrame) -> np.ndarray:
    """FILTER_BITS bits with one set for each item, of which several may share one."""
    spot = F.pmod("item", F.lit(FILTER_BITS)) + 1
    rows = items.groupBy(F.bitmap_bucket_number(spot).alias("n")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits"))
    out = np.zeros((FILTER_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in rows.toLocalIterator():
        out[row["n"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def may_hold(bits: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Marks the items that may be among those of ``item_bits``; none of these is missed."""
    at = item % FILTER_BITS
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): each linked item with the smallest of its component.

    Distributed union-find: in turn, every item ties its larger and its smaller neighbours to the
    smallest item it knows, until nothing changes. Returns item, group.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .filter("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = stored(small.select("e.a", "e.b").filter("a <> b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("item"), F.col("b").alias("group")).union(edges.select("b", "b").distinct())


def sketch(value: np.ndarray, count: np.ndarray) -> list[bytes]:
    """A bit field for each set of hashes: bit i tells whether an odd number of its hashes fall on i.

    Two sets differ in at least as many hashes as their fields do in bits.
    """
    owner = np.repeat(np.arange(len(count)), count)
    spots = np.bincount(owner * SKETCH_BITS + ((value >> np.uint64(13)) % np.uint64(SKETCH_BITS)).astype(np.int64),
                        minlength=len(count) * SKETCH_BITS)
    return [row.tobytes() for row in np.packbits((spots & 1).astype(bool).reshape(len(count), SKETCH_BITS), axis=1)]


def _across(labelled: DataFrame, sketches: DataFrame, differences: Callable) -> DataFrame:
    """Pairs of items of one key but different groups that may be near copies, going by their sketches.

    Large keys are cut into blocks of about BLOCK items, and each task compares two blocks.
    """
    spots = F.pmod(F.xxhash64("item"), F.col("blocks"))
    dealt = (labelled.withColumn("own", spots).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .join(sketches, "item")
             .select("key", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own", "item", "group",
                     "size", "sketch"))

    def pairs(rows: pa.Table, start: np.ndarray) -> pa.RecordBatch:
        item, group, size, own, x, y = (rows.column(c).to_numpy() for c in ("item", "group", "size", "own", "x", "y"))
        bits = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64).reshape(len(item), -1)
        ends = np.append(start[1:], len(item))
        after = np.repeat(ends, ends - start) - np.arange(len(item)) - 1  # rows that follow in the same two blocks
        found, one, step = [np.empty((2, 0), np.int64)], np.flatnonzero(after), 1
        while len(one):  # each row with the one that many steps after it, in all blocks at once
            i = one[(group[one] != group[one + step]) & ((x[one] == y[one]) | (own[one] != own[one + step]))]
            most = differences(size[i], size[i + step])
            i, most = i[abs(size[i] - size[i + step]) <= most], most[abs(size[i] - size[i + step]) <= most]
            i = i[np.bitwise_count(bits[i] ^ bits[i + step]).sum(1, dtype=np.int64) <= most]
            found.append(np.stack([item[i], item[i + step]]))
            step += 1
            one = one[after[one] >= step]
        both = np.sort(np.concatenate(found, axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last rows, as more of their two blocks may follow
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held else rows
            place = np.stack([rows.column(c).to_numpy() for c in ("key", "x", "y")])
            start = np.append(0, np.flatnonzero((place[:, 1:] != place[:, :-1]).any(0)) + 1)
            if len(start) > 1:
                yield pairs(rows.slice(0, start[-1]), start[:-1])
            held = rows.slice(start[-1])
        if held:
            yield pairs(held, np.zeros(1, np.int64))

    # Most keys have few items, so a call for each would take longer than the comparisons.
    dealt = dealt.repartition("key", "x", "y").sortWithinPartitions("key", "x", "y")
    return dealt.mapInArrow(compare, "a long, b long").distinct()


def near_groups(keys: DataFrame, sketches: Callable[[DataFrame], DataFrame], differences: Callable,
                check: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components of items that share a key and pass ``check``: item, group.

    ``keys`` comes from shared_keys and must be stored. ``sketches`` gets the items whose sketches are needed
    and returns item, size and sketch of these or more.
    ``differences`` gives the most elements in which near copies of two sizes can differ. ``check``
    gets distinct pairs (a, b) and returns those that are near copies.
    """
    others = keys.filter("item <> first").select(F.explode(F.array("first", "before")).alias("a"), F.col("item").alias("b"))
    links = stored(check(others.distinct()), "links")
    groups = stored(components(links), "groups")

    # Keys of up to three items have been compared in full; of keys with equal items, one is enough.
    labelled = keys.select("key", "item").join(groups, "item", "left").withColumn("group", F.coalesce("group", "item"))
    wide = (labelled.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most"), F.count("item").alias("n"),
                                        F.sum(F.xxhash64("item").cast("decimal(38,0)")).alias("items"))
            .filter("least <> most and n > 3").groupBy("n", "items").agg(F.min("key").alias("key"))
            .select("key", F.expr(f"(n + {BLOCK - 1}) div {BLOCK}").alias("blocks")))
    compared = labelled.join(wide, "key")
    found = stored(check(stored(_across(compared, sketches(compared.select("item").distinct()), differences), "pairs")), "links")
    return components(links.union(found))
