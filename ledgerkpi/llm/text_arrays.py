"""Words, lines and their hashes for whole batches of texts at once.

A batch's texts lie in one UTF-8 buffer, so word borders and 64-bit hashes come from a few
numpy passes instead of a Python loop over words. Words are runs of anything but the six ASCII
white-space characters. Two different words get equal hashes with a chance of 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20  # texts worked on together; a longer single text is a chunk of its own

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit integers, so that sums and slices of them act as random."""
    out = x ^ (x >> np.uint64(32))
    for _ in range(2):  # in place, as these arrays are large
        out *= np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return out


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range of ``data``, which must end with eight spare bytes."""
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    left, at = end - start, start
    out = left.astype(np.uint64)
    live: np.ndarray | slice = slice(None)
    while len(at):
        block = eights[at] & _LOW_BYTES[np.minimum(left, 8)]
        out[live] = mix((out[live] + np.uint64(0x9E3779B97F4A7C15)) ^ block)
        more = np.flatnonzero(left > 8)
        live = more if isinstance(live, slice) else live[more]
        at, left = at[more] + 8, left[more] - 8
    return out


class HashTable:
    """Values by key: hashed keys in ascending order, found from where their first bits point."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        hashes = mix(keys)
        by_hash = np.argsort(hashes)
        self.hashes = np.append(hashes[by_hash], np.uint64(2**64 - 1))
        self.values = np.concatenate([values[by_hash], np.zeros((1, *values.shape[1:]), values.dtype)])
        bits = max(1, int(len(keys)).bit_length() + 1)
        self.shift = np.uint64(64 - bits)
        self.starts = np.searchsorted(self.hashes[:-1], np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is there, and its row of ``values`` (any, if not)."""
        wanted = mix(keys)
        at = self.starts[wanted >> self.shift]
        behind = np.flatnonzero(self.hashes[at] < wanted)
        while len(behind):
            at[behind] += 1
            behind = behind[self.hashes[at[behind]] < wanted[behind]]
        return (self.hashes[at] == wanted) & (at < len(self.hashes) - 1), at


@dataclass
class Texts:
    """Texts end to end in one buffer; ``bounds`` holds where each starts, and the end."""

    data: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(column: pa.Array, lower: bool = False) -> Texts:
        """The texts of an Arrow string column; a null counts as an empty text."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        size = int(bounds[-1] - bounds[0])
        data = np.zeros(size + 8, np.uint8)
        if size:
            raw = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
            data[:size] = LOWER[raw] if lower else raw
        return Texts(data, bounds - bounds[0])

    def per_text(self, at: np.ndarray) -> np.ndarray:
        """How many of the ascending positions ``at`` lie in each text."""
        return np.diff(np.searchsorted(at, self.bounds))

    def words(self, gap: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every run without ``gap`` bytes; none reaches from one text into the next."""
        inside = ~gap[self.data[:-8]]
        size = len(inside)
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = self.bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < size)]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1


def per_group(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring ``bounds``; empty ranges give 0."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def chunks(batches: Iterator[pa.RecordBatch], text: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of record batches with about ``size`` bytes of text each, to bound memory."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(lengths)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def distinct(keys: np.ndarray) -> np.ndarray:
    """The different keys in ascending order."""
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def expand(start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``start``, ``count`` of them, and the index of the range each comes from."""
    owner = np.repeat(np.arange(len(start)), count)
    first = np.cumsum(count) - count
    at = np.repeat(start - first, count)
    at += np.arange(len(owner))
    return at, owner
