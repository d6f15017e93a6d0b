"""Counts that describe a text's form: words, symbols, capitals, repetition.

``text_stats`` adds them to each row in one pass over the text. A null text counts as empty and
has zeros everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerkpi.llm.text_arrays import IS_SPACE, Texts, chunks, hash_spans, mix, per_group

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper",
          "n_digits", "n_marks", "n_stops", "n_ascii", "n_echo_words", "n_long_words")


def _bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


#: Which bytes each plain count adds up; the first byte of a character stands for it.
_TABLES = {
    "word_chars": ~IS_SPACE & ((np.arange(256) & 0xC0) != 0x80),
    "n_symbols": _bytes("#*$%&|<>"),
    "n_upper": _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "n_digits": _bytes("0123456789"),
    "n_marks": _bytes("!\"'()+-/:;=?@[\\]^_`{}~"),
    "n_stops": _bytes(".,"),
    "n_ascii": _bytes("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"),
}


def repeated(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def count_texts(texts: Texts) -> dict[str, np.ndarray]:
    """The counts named in COUNTS for each text."""
    data, bounds = texts.data[:-8], texts.bounds
    seen = np.stack([np.bincount(data[a:b], minlength=256) for a, b in zip(bounds, bounds[1:])])
    out = dict(zip(_TABLES, (seen @ np.stack([*_TABLES.values()]).T.astype(np.int64)).T))
    start, end = texts.words()
    words = np.searchsorted(start, bounds)
    out["n_words"] = np.diff(words)
    out["n_long_words"] = per_group(end - start > 12, words)

    owner = np.repeat(np.arange(len(bounds) - 1), out["n_words"])
    hashes = hash_spans(texts.data, start, end) + mix(owner.astype(np.uint64) + np.uint64(1))
    echo = np.zeros(len(start), bool)
    echo[1:] = hashes[1:] == hashes[:-1]
    out["n_echo_words"] = per_group(echo, words)
    covered = np.zeros(len(start), bool)
    if len(start) > 2:
        windows = mix(mix(mix(hashes[:-2]) + hashes[1:-1]) + hashes[2:])
        whole = owner[:-2] == owner[2:]
        twice = np.zeros(len(windows), bool)
        twice[whole] = repeated(windows[whole])
        for shift in range(3):
            covered[shift:len(twice) + shift] |= twice
    out["n_repeat_words"] = per_group(covered, words)

    breaks = np.flatnonzero(data == 10)
    begin = np.union1d(bounds[:-1], breaks + 1)
    begin = begin[begin < len(data)]
    stop = np.append(begin[1:], len(data))
    stop = stop - ((stop > begin) & (texts.data[stop - 1] == 10))
    filled = np.searchsorted(start, stop) > np.searchsorted(start, begin)
    begin, stop = begin[filled], stop[filled]
    owner = np.searchsorted(bounds, begin, "right") - 1
    lines = hash_spans(texts.data, begin, stop) + mix(owner.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(lines, return_index=True)
    out["n_lines"] = np.bincount(owner, minlength=len(bounds) - 1)
    out["n_dup_lines"] = out["n_lines"] - np.bincount(owner[first], minlength=len(bounds) - 1)
    return out


def text_stats(docs: DataFrame, text: str = "text", keep: list[str] | None = None, into: str = "stats") -> DataFrame:
    """The columns ``keep`` (all, if not given) and a struct ``into`` with the COUNTS of each text.

    A column of ``keep`` that is named like ``into`` gives way to it.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != into]
    needed = docs.select(*dict.fromkeys([*kept, text]))
    schema = T.StructType([*(needed.schema[c] for c in kept),
                           T.StructField(into, T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, text):
            counts = count_texts(Texts.of(part.column(text)))
            stats = pa.StructArray.from_arrays([pa.array(counts[c], pa.int64()) for c in COUNTS], list(COUNTS))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), stats], [*kept, into])

    return needed.mapInArrow(add, schema)
